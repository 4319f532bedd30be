"""DataFrame-to-DataFrame operators of the holds analytics."""

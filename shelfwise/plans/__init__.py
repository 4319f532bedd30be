"""End-to-end plans: the reports, their publication, diagnostics and analyses."""

"""Typed source scans, database extracts and report sinks."""

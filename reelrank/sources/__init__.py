"""Input scans, lake tables and delimited text."""

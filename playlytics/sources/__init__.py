"""Readers and writers: raw tables, dumped literal lines and CSV exports."""

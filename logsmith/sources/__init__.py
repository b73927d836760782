"""Readers for line tables and record layouts, and the text sinks of the jobs."""

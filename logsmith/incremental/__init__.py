"""Stored report tables updated by repeated batch runs over new log files."""

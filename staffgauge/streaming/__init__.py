"""Structured Streaming jobs over arriving timesheet files."""

"""Readers of the event feed and raw files, and the stores tables load into."""

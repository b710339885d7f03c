"""Readers and writers: typed tables, raw JSON Lines, CSV export, model tables."""

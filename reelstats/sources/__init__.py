"""Readers: stored tables and raw CSV, JSON and envelope messages."""

"""Column expressions shared by the jobs: calendar fields, text validation, envelopes."""

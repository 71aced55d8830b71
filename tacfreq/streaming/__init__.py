"""Streaming jobs over staged files: running frequencies and late records, with restart-safe outputs."""

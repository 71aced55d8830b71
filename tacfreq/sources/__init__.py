"""Readers for a store kept as tables or laid out as files."""

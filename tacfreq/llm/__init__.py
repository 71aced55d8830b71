"""Preparing text for training language models: identification, filtering,
removal of copies, extraction, tokens and packing."""

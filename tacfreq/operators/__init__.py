"""Operators on DataFrames: scoping, frequency counting and attachment, join sizing, connected components and record projections."""

"""Reusable DataFrame transformations. Columns that an operator does not use pass through unchanged."""

"""Reusable DataFrame operators: keys, quality checks, ranking, layout, governance."""

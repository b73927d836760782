"""Reusable DataFrame operators: grouping, top-k, range lookup and sketches."""

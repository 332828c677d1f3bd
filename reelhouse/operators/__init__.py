"""Reusable DataFrame operators: versions, validation, sketches, graphs."""

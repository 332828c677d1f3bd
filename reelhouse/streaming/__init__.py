"""Structured Streaming jobs over arriving rentals, payments and customer versions."""

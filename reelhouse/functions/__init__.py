"""Row-level helpers: column expressions for keys, dates and text."""

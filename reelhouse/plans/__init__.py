"""Jobs: the star schema, ingestion, warehouse publishing and reports."""

"""Ingestion of raw feed documents and item pages into clean sale rows, with data quality checks."""

"""Data sources and sinks: tables, the feed, item pages and output directories."""

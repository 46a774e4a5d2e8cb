"""Orchestrate the full pipeline on one warehouse: loads, merges, and scheduled alerts and reports."""

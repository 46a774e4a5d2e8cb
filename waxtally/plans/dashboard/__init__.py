"""Queries for the dashboard pages."""

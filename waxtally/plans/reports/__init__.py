"""Compute, store, deliver and archive the daily report."""

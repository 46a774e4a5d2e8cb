"""Relationships among artists and genres, for music discovery beyond the charts."""

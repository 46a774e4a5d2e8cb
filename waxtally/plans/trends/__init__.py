"""Exact trends over the full sales history. Revenue is summed in cents; ties are broken by name, ascending."""

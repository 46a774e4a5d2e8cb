"""Distinct counts, quantiles and best sellers from sketches and histograms that stay small at any sales volume."""

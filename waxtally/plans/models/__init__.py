"""Models trained on sales and catalogue data. Each is evaluated on held-out data."""

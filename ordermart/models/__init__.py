"""Models trained on order data and evaluated on held-out data."""

"""Warehouse models and the batch loads that build, export and append them."""

"""Warehouse load: transform responses into annual series, an aligned panel and the star schema."""

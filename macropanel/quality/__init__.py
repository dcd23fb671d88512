"""Data quality checks on the feeds and the warehouse that detect silent load failures."""

"""Fitted models and clustering. Spark builds features and aggregates; NumPy does small solves."""

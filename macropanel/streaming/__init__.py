"""Streaming jobs that update stored tables incrementally.

Corrections and duplicates can arrive arbitrarily late, so watermarks cannot be used to drop data.
Each stream instead keeps its state in tables, which are committed atomically with its output.
"""

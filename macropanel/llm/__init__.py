"""Text corpus preparation for language model training: cleaning, deduplication and packing.

Each operator reads only the columns it specifies, so other columns may have any name. Null text is
treated as empty. Nothing outside this package depends on it.
"""

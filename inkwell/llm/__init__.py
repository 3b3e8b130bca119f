"""Operators that prepare a text corpus for training language models: quality and language
filters, near-duplicate search over texts and vectors, removal of repeated passages,
tokenizing and packing, sharding, and web archives. Each takes and returns DataFrames."""

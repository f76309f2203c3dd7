"""Operators for preparing text corpora: near-duplicate joins, cleaning, tokenising, packing."""

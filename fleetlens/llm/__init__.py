"""Preparation of text corpora for training language models: deduplication, filtering, packing, search."""

"""Preparing text corpora for language-model training: search, filtering, deduplication, packing."""

"""Preparing text corpora for language-model training: quality, duplicates, tokens, packing, search."""

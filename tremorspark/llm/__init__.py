"""Preparing text corpora for language-model training: quality rules, near-duplicate
search, personal data, source mixing, token files and sequence packing."""

"""Preparation of text corpora for training language models: filtering, deduplication, tokens and packing."""

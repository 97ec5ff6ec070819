"""Preparation of text corpora for training: deduplication, filtering, encoding and archives."""

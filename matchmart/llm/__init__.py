"""Operators for preparing text corpora: cleaning, deduplication, mixing, tokenizing and scoring."""

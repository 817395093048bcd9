"""Operators for preparing text corpora: language, duplicates, contamination, mixing."""

"""Preparing text corpora for training language models.

Quality and toxicity scoring, near-duplicate search over texts and vectors,
exact top-k search, secret scans, source mixing, tokenising and token files.
Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them
to the tables of a data folder.
"""

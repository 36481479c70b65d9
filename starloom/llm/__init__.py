"""Prepare text corpora for training language models: extract, filter, deduplicate, encode, pack.

Nothing else in the library depends on this package.
"""

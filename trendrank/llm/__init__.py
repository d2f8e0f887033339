"""Prepare text corpora for training language models: filter, deduplicate, redact and pack.

Nothing else in the library imports this package, so it can be left out of an installation.
"""

"""Prepare text corpora for training: extract, filter, deduplicate, mix and tokenize."""

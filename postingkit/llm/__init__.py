"""Corpus preparation for language-model training: filters, near-duplicate search, scoring and tokens."""

"""Corpus preparation for language-model training: language, duplicates, contamination, quality, tokens, archives."""

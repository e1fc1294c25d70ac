"""Preparation of text corpora for language-model training: filters, near-duplicate search, scoring, tokenizing."""

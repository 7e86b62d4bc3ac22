"""Preparing text corpora for language-model training: deduplication, filtering, scoring, mixing and formatting."""

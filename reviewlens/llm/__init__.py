"""Preparing text corpora for language-model training: filters, deduplication, mixing, extraction and scoring."""

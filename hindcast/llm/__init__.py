"""Preparing text corpora for language-model training: counting, filtering, deduplicating, mixing and sharding."""

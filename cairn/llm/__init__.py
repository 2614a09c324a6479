"""Operators for preparing language-model training text: identification, filtering, deduplication, packing, storage."""

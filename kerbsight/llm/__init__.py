"""Text preprocessing for language model training: web archives, extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package.
"""

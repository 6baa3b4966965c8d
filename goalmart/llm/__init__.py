"""Text corpus preparation for language model training: scoring, cleaning, deduplication and data mixing.

Nothing else in the library depends on this package.
"""

"""Text corpus preprocessing for language model training: filtering, deduplication, search and tokenization.

Operators that add columns overwrite input columns with the same name and preserve all others.
"""

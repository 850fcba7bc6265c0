"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take DataFrames with a `text` column, plus a `doc_id` if they compare rows. Operators that
add columns overwrite any with the same name and preserve the rest. Nothing else in the library
depends on this package.
"""

"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and packing.

Documents are rows with ``doc_id`` and ``text`` columns. A *word* is a run of characters other than ASCII whitespace.
Nothing else in the library depends on this package.
"""

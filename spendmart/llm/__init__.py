"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and packing.

Unless documented otherwise, document operators follow these conventions. They read an integer id column and a text
column, ``doc_id`` and ``text`` by default, and ignore all other columns regardless of name. Null text is treated as
empty. Every row counts as a document, even if its id is null or duplicated. Empty input produces empty output.
"""

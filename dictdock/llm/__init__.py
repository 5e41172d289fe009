"""Prepare a text corpus for language-model training: filtering, deduplication, scoring, mixing and sharding.

A *document* is a row with a ``doc_id`` (bigint) and a ``text``. Nothing else in the library depends on this package.
"""

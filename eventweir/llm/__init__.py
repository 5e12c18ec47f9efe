"""Operators that turn a raw text corpus into training data for language models.

Filtering: `quality_classifier`, `quality_rules`. Deduplication: `simhash`, `passages`. Search: `neighbours`.
Encoding and layout: `chat`, `piece_sampling`, `packing`, `records`, `sharding`.

A document table has at least an integer `doc_id` column and a `text` column. Both may contain duplicates or nulls;
each operator documents how it handles those rows. Nothing else in the library imports this package.
"""

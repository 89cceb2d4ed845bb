"""Prepare text corpora for training: filter, deduplicate, redact, score, mix, tokenize and shard them.

Operators read the ``doc_id`` and ``text`` columns by default. Those that add columns preserve all rows and all
other columns; an input column with the same name as an output column is overwritten.
"""

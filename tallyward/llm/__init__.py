"""Prepare text corpora for training language models.

Documents are rows with ``doc_id`` (bigint) and ``text`` columns. Operators that score or transform individual documents
return every input row with their output columns added; an input column of the same name is replaced, and all others
pass through unchanged. Null text is treated as empty, and an empty input produces an empty result. ``jobs`` runs each
operator over a folder of tables.
"""

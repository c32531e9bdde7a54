"""Preparing text corpora for language-model training: deduplication, filtering, scoring, packing.

Each module holds one operator on DataFrames of documents (``doc_id``, ``text`` and any further
columns) and a job ``(spark, location)`` that applies it to a folder's ``documents`` table.
"""

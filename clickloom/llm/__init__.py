"""Prepare text corpora for language model training: extraction, filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with a ``text`` column and, where documents are compared or ordered, an integer ``doc_id``.
Each operator has its own module; :mod:`clickloom.llm.jobs` applies them to a directory of tables.
"""

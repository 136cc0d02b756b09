"""Operators that prepare text corpora for training language models.

Every operator works on a ``documents`` table (``doc_id``, ``text`` and any further
columns) or an ``embeddings`` table and runs as Spark jobs whose groups stay bounded.
"""

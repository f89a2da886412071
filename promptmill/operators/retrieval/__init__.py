"""Embedding, indexing and search.

The entry points are ``indexing``, ``search``, ``approximate`` and ``answering``. Internally, ``cells``
prunes the candidate vectors for each query, ``tiles`` co-locates queries and candidates in tasks,
``scoring`` scores them within each task, and ``hits`` merges the per-task results.
"""

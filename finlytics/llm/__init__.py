"""Training-data operations on text corpora and embeddings.

Each module holds one operator, its general interface and the query that applies it to the
tables ``documents``, ``embeddings`` and ``labels``. Nothing else in the library imports this
subpackage.
"""

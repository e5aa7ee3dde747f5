"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables named ``documents``, ``pages``, ``embeddings``,
``benchmark`` and ``labels``. Nothing else in the library imports this package.
"""

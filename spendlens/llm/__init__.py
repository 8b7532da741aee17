"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; :mod:`.jobs` applies them to
the ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` tables of a folder.
"""

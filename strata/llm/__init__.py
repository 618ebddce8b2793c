"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and, below it, the
job that applies it to the ``documents`` or ``embeddings`` table of a folder.
Nothing outside this package imports it.
"""

"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames, and the job that applies
it to the ``documents``, ``embeddings`` or ``conversations`` table of a folder.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents: an id column and a text column,
whose names are arguments. Operators return the id and their results, so columns of the
input never clash with theirs.
"""

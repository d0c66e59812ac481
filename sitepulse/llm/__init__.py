"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` has
the jobs that read a corpus folder and return one row per document, piece or
neighbour.
"""

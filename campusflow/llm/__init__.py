"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or web pages, and a
``run_*`` function that applies it to the tables under a folder.  Texts are
handled whole, a missing text counts as an empty one, and columns that an
operator does not know are left out of its working set.
"""

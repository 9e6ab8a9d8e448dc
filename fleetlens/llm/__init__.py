"""Preparation of text corpora for language-model training.

Each module holds one operator on a ``documents`` or ``pages`` table and the job
that applies it to the tables of a data folder. Nothing else in the library
imports this package.
"""

"""Preparing text corpora for language-model training.

Each module is one operator over plain DataFrames; ``queries`` applies them to
the ``documents``, ``benchmark``, ``labels``, ``pages`` and ``conversations``
tables of a data folder.  Nothing else in the package imports this one.
"""

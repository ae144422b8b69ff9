"""Preparation of text for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder holding the tables ``documents``, ``labels`` and
``embeddings``. Operators read only the columns they are told to read, so any
other columns of the input, whatever their names, are left alone.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; :mod:`promolens.llm.jobs`
applies them to a data folder. They share the helpers in ``workspace`` (tables kept in the
cluster's shared folder), ``components`` (connected components) and ``textbytes`` (vectorised
word hashing inside tasks).
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a data folder.  Intermediate tables that
cut a long lineage are written below the session's ``spark.checkpoint.dir``.
"""

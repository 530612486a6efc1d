"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames and an ``*_at(spark, tables_dir)``
entry point that applies it to the stored ``documents`` or ``pages`` table. A word is
always a run of characters other than space and ``\\t``-``\\r``.
"""

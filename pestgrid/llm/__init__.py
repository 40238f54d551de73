"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and a
thin report of ``(spark, data_dir)`` that applies it to the ``documents`` table
(and the tables beside it) with production parameters.
"""

"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface over any table of
documents, and a ``run_*`` function that applies it to the ``documents`` table
of a folder. Nothing else in the library imports this subpackage.
"""

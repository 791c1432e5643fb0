"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames together with the job that
applies it to a folder of tables.  Nothing else in the package imports this
subpackage.
"""

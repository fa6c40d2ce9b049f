"""Operators for preparing language-model training data from tables of text.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and the
job of ``(spark, data_dir)`` that applies it to the tables of a data folder.
"""

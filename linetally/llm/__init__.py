"""Preparing text for language-model training: scoring, deduplication, packing.

One module per operator. Each has a general DataFrame function and a
``<name>_report(spark, folder)`` over the tables of a folder. Nothing outside
this package depends on it.
"""

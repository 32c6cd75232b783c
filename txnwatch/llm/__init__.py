"""Preparation of text and vector tables for training language models.

Each module holds one operator and a job of the form ``(spark, tables_dir)``
that applies it to a whole table. Nothing outside this package imports it.
"""

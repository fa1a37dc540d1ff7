"""Corpus preparation for language-model training: deduplication, filters, packing.

Every operator takes DataFrames and returns DataFrames; the functions that
take ``(spark, data_dir)`` apply an operator to a table of a data folder.
"""

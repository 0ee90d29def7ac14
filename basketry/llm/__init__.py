"""Corpus preparation for language-model training: de-duplication, scans, mixing, encoding.

Each module holds one operator, a function of DataFrames, and the job that applies it to the
``documents`` table of a folder.  Nothing outside this package imports it.
"""

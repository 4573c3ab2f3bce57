"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` reads the tables of a data folder,
applies the operators with production settings and returns what they decided per document.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator over Spark DataFrames; :mod:`tallyline.llm.queries`
applies them to the tables of a data folder.
"""

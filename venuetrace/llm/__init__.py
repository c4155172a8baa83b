"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`venuetrace.llm.queries`
applies them to the tables under a root folder. Nothing else in the library
imports this package.
"""

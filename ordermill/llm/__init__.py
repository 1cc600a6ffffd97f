"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames, and
:mod:`ordermill.llm.jobs` applies them to whole tables of a data folder.
"""

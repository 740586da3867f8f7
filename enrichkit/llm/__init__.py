"""Operators for preparing language-model training data from a table of documents.

Each module holds one operator over documents given as a DataFrame with an id
column and a text column; :mod:`enrichkit.llm.queries` applies them to a folder
of tables.
"""

"""Operators for preparing language-model training data from a table of documents.

Every operator takes DataFrames and returns a DataFrame; nothing else in the library
imports this subpackage. ``suara.llm.queries`` applies each one to a folder of tables.
"""

"""Operators that prepare large text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds one
entry point per job over a folder of tables.  Nothing else in the library
imports this package.
"""

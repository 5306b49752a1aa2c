"""Preparation of text for training language models: filtering, duplicates, tokens, packing, search.

Every operator takes DataFrames and returns DataFrames (or columns), works on
whole texts and keeps its own Python small: Spark divides and moves the work.
"""

"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames and keeps its own module; `queries` applies
them to a folder with the tables `documents`, `pages`, `benchmark`, `labels` and
`embeddings`.
"""

"""Corpus preparation for training language models: one module per operator,
each working on a ``documents`` DataFrame, and ``queries`` with one job each."""

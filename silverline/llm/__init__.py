"""Preparation of text corpora for training language models: one operator per module, queries over a data set in ``queries``."""

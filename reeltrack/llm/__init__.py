"""Preparation of text corpora for training language models: deduplication, filtering,
decontamination, mixing, sharding, chat formatting and personal-data detection.

Every operator takes DataFrames and returns DataFrames. Intermediate tables go to fresh
folders below the session's shared checkpoint folder. ``queries`` applies the operators to
the corpus tables of one folder.
"""

"""Preparation of training text for language models: each module is one operator on DataFrames."""

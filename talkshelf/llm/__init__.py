"""Operators that prepare large text and vector corpora for training language models."""

"""Operators that prepare text, web and vector data for training language models."""

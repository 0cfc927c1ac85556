"""Preparing text, vectors and conversations for the training of language models."""

"""Operators that prepare documents, embeddings and web pages as training data for language models."""

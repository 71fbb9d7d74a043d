"""Preparation of language-model training data: cleaning, de-duplication, mixing, formatting, encoding."""

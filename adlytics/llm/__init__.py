"""Preparation of language-model training data: cleaning, de-duplication, tokenizing and packing."""

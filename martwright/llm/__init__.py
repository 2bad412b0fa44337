"""Operators for preparing language-model training data: cleaning, scoring, de-duplication, encoding, packing."""

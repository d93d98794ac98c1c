"""Operators that clean, score, compare and encode documents for language-model training."""

"""Operators for preparing language-model training data: tokens, duplicates, quality, language, search."""

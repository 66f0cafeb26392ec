"""Operators that clean a text corpus for language-model training."""

"""Operators that clean, search and arrange a text corpus before a language model is trained on it."""

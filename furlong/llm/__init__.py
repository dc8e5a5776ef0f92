"""Corpus preparation for language models: filtering, de-duplication, mixing."""

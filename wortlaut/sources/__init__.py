"""Readers and writers for article files, the article store and gold annotations."""

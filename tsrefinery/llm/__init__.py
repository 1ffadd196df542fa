"""Operators that turn a crawl of documents and pages into language-model training data."""

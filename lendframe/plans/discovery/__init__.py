"""Discovery of duplicates, relationships and reading patterns that the keys do not capture."""

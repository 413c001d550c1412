"""Read-only reports on loans, members and the collection."""

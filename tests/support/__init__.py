"""Shared test helpers. All people, books and addresses in the tests are fictional."""

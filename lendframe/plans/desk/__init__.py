"""Lending desk plans that process checkouts, holds and returns under the library's rules."""

"""Judging documents by their repeated lines and their licences, with built-in expressions only."""

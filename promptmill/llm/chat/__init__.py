"""Bringing chat records of many layouts into one training format, with built-in expressions only."""

"""Pluggable chat models, embedders and tokenizers."""

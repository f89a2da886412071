"""Lightweight models trained on DataFrames."""

"""Synthetic tables, pure Python reference implementations of the jobs, and shared test helpers."""

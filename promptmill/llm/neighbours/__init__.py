"""Approximate nearest neighbour search using a forest of random-projection trees."""

"""Exact and approximate nearest-neighbour search over item factors."""

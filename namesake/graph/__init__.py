"""Algorithms on the match graph: connected components, greedy leader clustering, shortest paths and bridges."""

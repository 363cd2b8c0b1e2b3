"""Algorithms on the undirected interaction graph, written as joins and aggregations."""

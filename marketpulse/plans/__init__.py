"""Composed jobs and the query catalogue over a folder of input tables."""

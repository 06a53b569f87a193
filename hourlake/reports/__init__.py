"""Analyses of staged events beyond the three marts: trends, actors, repositories and their networks."""

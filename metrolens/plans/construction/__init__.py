"""Analyses of building permits. Units are the sum of the four reported counts."""

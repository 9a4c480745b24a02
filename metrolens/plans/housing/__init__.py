"""Analyses of home values and rents. A metro's monthly value is the mean of its positive source values."""

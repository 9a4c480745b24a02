"""Analyses of housing demand drivers: population and unemployment."""

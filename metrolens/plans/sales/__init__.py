"""Analyses of the sales export. Jobs use the latest row per region and month unless documented otherwise."""

"""Warehouse jobs: feed panels, staging loads and the metro-by-month trends table."""

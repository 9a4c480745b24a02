"""Read source feeds and parse their raw rows into typed records with canonical ids."""

"""Statistical market models: estimation, forecasting, clustering and diagnostics."""

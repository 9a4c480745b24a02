"""Incremental jobs that update stored tables from new deliveries. All are idempotent and safe to restart."""

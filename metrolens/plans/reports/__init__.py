"""The market report: demographics, recent changes, national comparisons and annual permits."""

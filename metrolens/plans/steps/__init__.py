"""Intermediate results for each step of the warehouse and report pipelines, computed over the full input.

Use these to trace a missing row or incorrect value to the step that caused it.
"""

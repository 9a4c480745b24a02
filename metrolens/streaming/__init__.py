"""Structured Streaming jobs.

Each job processes the input files added since its last run, then updates and returns its output table.
Checkpoints are stored in the output directory, so a job restarted with the same directory resumes
without duplicating or losing rows. If ingestion has since replaced a file with a revised version,
the job reprocesses its input and produces the same result as a fresh run.
"""

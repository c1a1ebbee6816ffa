"""Batch jobs that read a study, run operators and write the results to a workspace."""

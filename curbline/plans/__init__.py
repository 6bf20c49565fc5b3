"""Batch jobs that run operators end to end and write the results to the given directories."""

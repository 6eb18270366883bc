"""Batch jobs that run the analytics and save the results to a table store."""

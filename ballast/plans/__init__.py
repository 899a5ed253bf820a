"""Batch jobs that run analyses in order and publish the results to a warehouse."""

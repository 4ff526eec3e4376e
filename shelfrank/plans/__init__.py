"""Batch jobs that read from the given paths, chain operators and publish the results."""

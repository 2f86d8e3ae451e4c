"""Batch jobs that read stored inputs, apply operators and publish the results."""

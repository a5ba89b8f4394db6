"""Batch jobs that apply operators to inputs and persist the results. Safe to interrupt and rerun."""

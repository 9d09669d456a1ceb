"""Batch jobs: each takes storage locations, runs the operators and writes the results."""

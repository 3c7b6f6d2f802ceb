"""Outputs of the jobs: JSON-line files, Kafka records and search-index requests."""

"""Batch jobs that load and maintain statement tables and quarantine invalid input."""

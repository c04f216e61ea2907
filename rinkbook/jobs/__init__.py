"""Batch jobs that take paths, quarantine invalid input, and can be safely stopped and rerun at any point."""

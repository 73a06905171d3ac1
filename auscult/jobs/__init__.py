"""Batch jobs that read the given inputs and write tables and models."""

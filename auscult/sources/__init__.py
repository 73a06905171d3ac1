"""Data sources and sinks: tables, CSV folders, message topics and scratch space."""

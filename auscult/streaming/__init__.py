"""Structured Streaming jobs.

Each job stores its tables and checkpoint under one ``output`` folder. When restarted with the same
folder, it resumes from the checkpoint without losing or duplicating messages.
"""

"""Batch jobs that write to a store, a topic or a database."""

"""Batch jobs that keep stored tables up to date and are safe to rerun after any failure."""

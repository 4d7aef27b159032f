"""Shared utilities for file access, intermediate tables, local DataFrames and concurrency."""

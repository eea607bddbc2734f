"""Shared utilities for corpus operators: document identity, staging, word arrays and shards."""

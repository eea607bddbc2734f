"""Batch jobs that execute plans and write the results to a warehouse. All are safe to rerun."""

"""Batch jobs that save their results and are safe to rerun or restart."""

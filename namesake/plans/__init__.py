"""Batch jobs. Each takes its source and target stores as arguments and is safe to rerun after an interruption."""

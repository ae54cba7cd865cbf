"""Batch jobs. Each reads its inputs, applies operators and writes the results, and is safe to rerun."""

"""Batch jobs. Each takes DataFrames and a warehouse, writes its outputs and is safe to rerun."""

"""Portfolio and bond analytics on the stored feeds."""

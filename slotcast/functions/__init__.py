"""Column expressions for timestamps, delay levels, risk bands and classification metrics."""

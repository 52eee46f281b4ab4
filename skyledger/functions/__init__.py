"""Column expressions: strict JSON reading, cleaning and formatting."""

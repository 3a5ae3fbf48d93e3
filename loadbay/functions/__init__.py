"""Column expressions for file formats, data types and array operations."""

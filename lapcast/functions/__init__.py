"""Column expressions for names, times and numbers."""

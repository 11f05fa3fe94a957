"""Column expressions and user-function surfaces."""

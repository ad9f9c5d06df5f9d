"""Column expressions for strict JSON access and date/time formatting and arithmetic."""

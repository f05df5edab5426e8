"""Column expressions for cleansing legacy values."""

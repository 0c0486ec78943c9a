"""Column expressions. Except for the Arrow UDFs, helpers take column names or SQL expressions."""

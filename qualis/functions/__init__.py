"""Column expressions and config models shared by the operators."""

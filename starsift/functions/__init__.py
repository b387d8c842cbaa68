"""Column expressions for tokenization, raw record parsing and prediction metrics."""

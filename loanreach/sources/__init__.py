"""Table schemas, input readers and output writers."""

"""Table-in, table-out building blocks."""

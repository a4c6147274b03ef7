"""Ad hoc jobs for user-supplied input: SQL statements and CSV files with an unknown schema."""

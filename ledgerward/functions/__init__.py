"""Column expressions. Unparseable text returns null regardless of ANSI mode."""

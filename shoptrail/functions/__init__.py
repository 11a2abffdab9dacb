"""Column expressions for parsing raw text. They use only built-in Spark functions and never raise."""

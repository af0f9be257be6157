"""Column expressions built entirely from native Spark functions, plus schema helpers."""

"""The analyses.  Each public query function takes ``(spark, tables_dir)``
plus keyword parameters and returns a DataFrame; ``*_SQL`` constants state the
same results in DuckDB SQL over tables registered under their names."""

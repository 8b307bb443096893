"""Complete jobs.  Each module holds DataFrame -> DataFrame job functions, runners that read
the input tables from a folder (``run_*(spark, root)``), and SQL statements of the results
that SQL can state, used by the test suite against DuckDB."""

"""The catalog jobs and their audit reports.

Each module holds pure functions over DataFrames (the logic) and ``run_*``
functions taking ``(spark, base_dir)`` that load the tables of one folder,
run a job and return its result.  Reference SQL for DuckDB, used by the tests
to check the jobs, lives in ``plans/sql/<query>.sql``.
"""

"""Jobs: the analyses bound to the raw tables.

Every job is a function ``job(spark, base_dir, **params) -> DataFrame`` that
reads the raw Parquet tables under ``base_dir``, stores the named tables its
analysis promises (replaced on each run) and returns the result. Module-level
``*_SQL`` constants state the same results in plain SQL over the raw tables
registered as views; the test-suite runs them on DuckDB as independent
oracles.
"""

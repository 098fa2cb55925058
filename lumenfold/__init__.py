"""lumenfold: batch analytics jobs written as Spark DataFrame plans.

The package is organised by layer:

* ``sources``   - readers for the raw tables and text formats, and sinks
                  (named tables, CSV exports, text reports).
* ``functions`` - column expressions (tokenisers, clock parsing, seasons, ...).
* ``operators`` - reusable DataFrame operators (tie-aware ranking, exact
                  medians, bucketed rolling windows, pagination, ...).
* ``plans``     - the analyses themselves, DataFrame in and DataFrame out.
* ``jobs``      - bindings of the analyses to the raw tables, including the
                  named tables each job stores; every job takes
                  ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

"""historymart: versioned dimensions, point-in-time attribution and data checks on Spark.

The package turns successive full extracts (or a change feed) of a mutable source table
into a slowly changing history (SCD Type 2), attributes facts either to the current
version or to the version in force on the fact's date, reconciles the two attributions,
and checks the results for uniqueness, missing values, allowed values and freshness.

Layout:

* ``sources``    declared schemas, validated loads, the history store and mart writers
* ``functions``  Column expressions shared by the operators (version key, in-force tests)
* ``operators``  generic DataFrame -> DataFrame operators; column names are parameters
* ``plans``      the lending jobs built from the operators, each ``(spark, tables_dir)``
* ``streaming``  Structured Streaming variants of the change-feed and loan jobs
"""

__version__ = "0.1.0"

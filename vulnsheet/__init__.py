"""vulnsheet: flatten security-advisory (CVRF) documents into queryable tables with Spark.

The package is organised the way the data flows:

* ``sources``   - reading landed documents (parquet tables, raw JSON bodies) and writing CSV.
* ``operators`` - generic DataFrame operators for nested data (flatten, unnest, explode, prefix).
* ``functions`` - column expressions (release keys, list keys, CVE/feed normalisation, CVSS).
* ``plans``     - the advisory tables, the product report and the analytics built on them.
* ``streaming`` - Structured Streaming versions of the landing and reporting jobs.
* ``jobs``      - one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

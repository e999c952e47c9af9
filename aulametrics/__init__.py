"""School-records analytics on Spark.

Composable ``DataFrame -> DataFrame`` functions over a table of school
records (profiles, accesses, grades, attendance and support requests), the
parsing of uploaded CSV files into such records, an idempotent loader into a
records store and streaming versions of the headline counters.

Subpackages: ``functions`` (shared column expressions), ``sources``
(reading and cleaning the records store and uploaded files), ``operators``
(the analyses), ``plans`` (jobs, the report and the loader) and
``streaming`` (Structured Streaming jobs).
"""

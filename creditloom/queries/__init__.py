"""Predefined jobs and reports over a raw data folder, each a function of ``(spark, folder)``.

Queries write their output to the folder set by ``spark.creditloom.output``. If it is unset, output goes
under the cluster's shared folder, where queries on the same raw data share one feature store for the
lifetime of the Spark application. In both cases a query reruns its own job, and builds its upstream
tables only if they are missing or stale.

For queries that can be expressed in plain SQL, ``sql/<query>.sql`` contains the DuckDB equivalent.
"""

"""Predefined queries over a data folder, each with the signature ``(spark, folder)``.

Each query reads the tables in `wattline.sources.tables` and returns its result. Queries that run
a job write its output to a new folder under ``spark.checkpoint.dir``; call the job directly to
choose the output path. Queries expressible in SQL are followed by an equivalent DuckDB statement,
and the tests compare the two results.
"""

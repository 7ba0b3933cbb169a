"""Batch jobs, grouped by purpose.

A job is a function that takes `(spark, source)`, where `source` is a directory of tables, and
returns a DataFrame. Jobs that write tables also accept `output`, which defaults to a new directory
under `spark.checkpoint.dir`. A `.sql` file named after a job defines its expected result for tests.
"""

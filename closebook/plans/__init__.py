"""Predefined reports and jobs that run on a directory of input tables.

Each public function takes `(spark, data_dir)` and returns a DataFrame. Functions that write tables also take
`output_dir`, which defaults to a scratch directory that exists for the lifetime of the Spark application.
"""

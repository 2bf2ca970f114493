"""Batch jobs. Each takes ``(spark, data_dir, settings)``, writes its output files and returns its result.

The ``sql`` directory holds reference queries for the jobs with exact results, which the tests compare against.
"""

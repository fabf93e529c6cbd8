"""Batch jobs, with one package per subject area.

Each job has two functions: a DataFrame transformation and an entry point named after the job. The
entry point takes ``(spark, data_dir)`` and applies the transformation to the tables in that
directory. Jobs that write output also take ``output_root``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

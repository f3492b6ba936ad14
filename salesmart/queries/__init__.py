"""Expose each job as a function that takes ``(spark, data_dir)`` and returns its result.

``data_dir`` is either a warehouse written by this library or a directory of ``<name>.parquet``
input tables. Jobs that write use a new store in the scratch space and return the written data, so
the input is never modified. To persist the output, call the job in :mod:`salesmart.plans` or
:mod:`salesmart.streaming` with your own store.
"""

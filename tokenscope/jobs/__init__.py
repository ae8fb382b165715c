"""Runnable jobs: each takes a ``SparkSession`` and a folder of input tables and returns a DataFrame.

The folder holds one Parquet dataset per table (``log_batches.parquet``, ``employees.parquet``,
``live_records.parquet``, ``predict_requests.parquet``, ``model_codes.parquet``). Jobs that write
(sinks, streams, saved models) put their output under the session's checkpoint directory.
"""

"""tokenscope: usage-telemetry analytics for a command-line coding assistant, on Apache Spark.

Raw deliveries from a log-shipping service (batches of nested JSON events) are normalised into a
typed event table, joined to an employee directory, summarised by a library of DataFrame queries,
streamed with Structured Streaming, and used to train a token-usage regression with Spark MLlib.

Every public function takes and returns DataFrames (or paths); nothing is collected to the driver
except small, bounded results such as discovered attribute keys or a model vocabulary.
"""

__version__ = "0.1.0"

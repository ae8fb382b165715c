"""Sources and sinks: raw log batches, the employee directory, live records and stored tables."""

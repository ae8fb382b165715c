"""DataFrame-to-DataFrame operators: normalisation, quality checks, deduplication, batching."""

"""Token-usage regression with Spark MLlib: features, splits, models, scoring and quality."""

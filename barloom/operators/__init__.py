"""DataFrame transformations built from native Spark expressions."""

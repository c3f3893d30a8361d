"""Sources and sinks: table specs, safe Parquet reads, model artifacts."""

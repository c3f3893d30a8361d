"""DataFrame-in, DataFrame-out operators of the acceptance pipeline."""

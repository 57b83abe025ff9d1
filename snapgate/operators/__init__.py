"""DataFrame-in, DataFrame-out operators over all datasets at once."""

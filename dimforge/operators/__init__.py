"""DataFrame-in, DataFrame-out operators that make up the warehouse pipeline."""

"""DataFrame operators: cleaning, sampling, profiling, models and metrics."""

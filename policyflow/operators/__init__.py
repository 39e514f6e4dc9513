"""DataFrame operators: cleaning, keyed selection, specs, profiling and more."""

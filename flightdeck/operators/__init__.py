"""DataFrame operators: cleaning, profiling, ids, dimensions, outliers and graphs."""

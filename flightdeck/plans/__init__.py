"""Jobs: reports, table projections, dimension work, loads and the pipeline."""

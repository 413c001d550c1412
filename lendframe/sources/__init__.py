"""Table I/O: read tables, publish results and materialize intermediate data on shared storage."""

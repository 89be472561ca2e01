"""Table-level operators: each takes DataFrames (or a Store) and returns DataFrames."""

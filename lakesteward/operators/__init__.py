"""DataFrame transforms with no side effects: each takes and returns DataFrames."""

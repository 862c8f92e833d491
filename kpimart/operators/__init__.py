"""DataFrame operators of the indicator mart; each takes and returns DataFrames."""

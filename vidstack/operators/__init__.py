"""DataFrame-to-DataFrame operators.  Inputs are DataFrames, parameters plain values."""

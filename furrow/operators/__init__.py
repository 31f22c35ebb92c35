"""Reports and table jobs, each a function from DataFrames to a DataFrame."""

"""Reports as functions from DataFrames to a DataFrame, grouped by business area."""

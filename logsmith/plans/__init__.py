"""The reports. Each function takes input DataFrames and returns a DataFrame."""

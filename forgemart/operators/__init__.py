"""The warehouse's transformations, as functions from DataFrames to DataFrames."""

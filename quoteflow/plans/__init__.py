"""The lending models and reports, as functions from DataFrames to DataFrames."""

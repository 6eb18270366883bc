"""Hospital analytics, implemented as functions that take DataFrames and return a DataFrame."""

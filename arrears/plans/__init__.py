"""Reports and analyses, implemented as functions that return DataFrames."""

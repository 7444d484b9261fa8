"""Reports and audits, implemented as transformations of warehouse DataFrames."""

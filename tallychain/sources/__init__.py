"""Read and parse raw exports into typed DataFrames."""

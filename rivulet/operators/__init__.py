"""DataFrame operators. Each takes and returns DataFrames and knows nothing of file layout."""

"""Table operators: each takes DataFrames and returns a DataFrame, for batch and streaming alike."""

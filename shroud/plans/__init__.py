"""Ready-made jobs. Each takes a session and the folder of input tables and returns a DataFrame."""

"""Jobs: each reads a data folder, runs the operators and returns a DataFrame."""

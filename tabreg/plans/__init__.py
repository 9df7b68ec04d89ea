"""Jobs: each reads the workflow's tables from a folder and returns a DataFrame."""

"""Jobs: each reads the reserve tables from a folder and returns its result DataFrame."""

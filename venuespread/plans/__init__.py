"""Named jobs: each reads the landed tables from a data folder and returns a DataFrame."""

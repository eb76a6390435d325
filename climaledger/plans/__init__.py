"""End-to-end jobs: each reads the stored tables of a data folder and returns a DataFrame."""

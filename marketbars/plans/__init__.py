"""The named jobs: each takes the session and a data folder and returns a DataFrame."""

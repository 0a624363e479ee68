"""End-to-end jobs. Each takes a session and a data folder and returns a DataFrame."""

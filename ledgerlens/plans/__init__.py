"""End-to-end jobs: each reads named tables from a data folder and returns
one report, audit or load result as a DataFrame."""

"""Data sources: Parquet folders, databases and CSV exports of spreadsheets."""

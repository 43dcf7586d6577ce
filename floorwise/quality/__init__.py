"""Data quality checks for the report inputs."""

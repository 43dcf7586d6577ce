"""Management metrics across all construction objects."""

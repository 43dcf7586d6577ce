"""Models trained on the portfolio: floor volumes, structure types and flat segments."""

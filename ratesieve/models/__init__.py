"""Fitted models: error scores, trends, forecasts, regimes and co-movement groups."""

"""Forecasting, scoring and recommendation models trained on sales and log data."""

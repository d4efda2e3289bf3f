"""Forecasting, prediction and clustering models trained on historical tickets, and their evaluation."""

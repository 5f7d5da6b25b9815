"""Estimation, forecasting and clustering models trained on the Gold tables."""

"""Estimators, time-series validation, hyperparameter tuning and the four-model forecasting suite."""

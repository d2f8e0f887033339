"""Modelling jobs on historical data: parameter fitting, forecasts, clustering and outliers."""

"""Fitted models: effects, predictions, segments, forecasts and recommendations."""

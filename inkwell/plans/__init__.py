"""Forecasting, scenario planning and the whole batch refresh."""

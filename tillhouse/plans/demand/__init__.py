"""Demand forecasts from the planning assumptions, and deviations of actual sales from them."""

"""Sales models: elasticity, seasonality, store factors, forecasts and price recommendations."""

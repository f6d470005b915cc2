"""List prices, promotions and shelf prices over time, and competitor price comparisons."""

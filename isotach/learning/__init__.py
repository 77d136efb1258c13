"""Models trained on the fact table: wind regimes, hub-height wind and short-term forecasts."""

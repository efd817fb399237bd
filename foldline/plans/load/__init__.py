"""Hourly power load per grid zone: cleaning, features, statistics and forecasts."""

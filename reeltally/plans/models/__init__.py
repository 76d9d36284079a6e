"""Models fitted to the whole warehouse: trends, effects, forecasts, peer groups and topics."""

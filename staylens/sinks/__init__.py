"""Publication of report results as atomically replaced tables."""

"""Models fitted to market history: forecasts, clusters, regimes and tuned rules."""

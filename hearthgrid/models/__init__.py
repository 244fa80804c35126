"""Statistical models of welfare and climate, fitted from distributed aggregates."""

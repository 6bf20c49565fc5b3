"""Statistical models of trips, fitted from aggregates and applied as expressions and lookups."""

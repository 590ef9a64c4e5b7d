"""Generic DataFrame operators: pick-one-per-key, upserts, type-2 history, trends,
checks and default aggregates. Keys, orders and metrics are arguments."""

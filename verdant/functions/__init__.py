"""Column expressions shared by the jobs: keyed randomness, text parsing,
calendar grains and period labels, ratios and display text."""

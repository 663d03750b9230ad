"""Gold layer: performance metrics for models, pairs and lineups, within cohorts of games with the same rules."""

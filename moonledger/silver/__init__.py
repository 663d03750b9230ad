"""Silver layer: select one source per game and flatten its records into four tables."""

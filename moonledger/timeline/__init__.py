"""The game timeline: action and outcome markers in moderator log order."""

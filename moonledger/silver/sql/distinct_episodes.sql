SELECT DISTINCT * FROM game_episodes

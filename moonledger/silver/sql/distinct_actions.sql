SELECT DISTINCT * FROM game_actions

SELECT DISTINCT * FROM game_players

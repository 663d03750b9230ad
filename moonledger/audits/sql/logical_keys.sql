SELECT 'episodes' AS dataset, episode_id, '' AS local_key FROM game_episodes
UNION ALL SELECT 'players', episode_id, player_id FROM game_players
UNION ALL SELECT 'actions', episode_id, step_index || ':' || seat_index FROM game_actions
UNION ALL SELECT 'events', episode_id, batch_index || ':' || entry_index FROM game_events

-- uses: distinct_actions, distinct_players
SELECT a.*, p.model_name
FROM distinct_actions a
LEFT JOIN distinct_players p ON p.episode_id = a.episode_id AND p.player_id = a.actor_id

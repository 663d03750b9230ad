-- uses: distinct_actions
SELECT episode_id, step_index, seat_index, actor_id, action_type, target_id
FROM distinct_actions a
WHERE target_id <> '-1'
    AND NOT EXISTS (FROM game_players p WHERE p.episode_id = a.episode_id AND p.player_id = a.target_id)

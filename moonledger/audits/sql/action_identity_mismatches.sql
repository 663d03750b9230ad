-- uses: distinct_actions, distinct_players
SELECT episode_id, step_index, seat_index, actor_id, player_seat_index,
    if(player_seat_index IS NULL, 'no_player', 'wrong_seat') AS problem
FROM distinct_actions
LEFT JOIN (SELECT episode_id, player_id AS actor_id, seat_index AS player_seat_index FROM distinct_players)
    USING (episode_id, actor_id)
WHERE seat_index IS DISTINCT FROM player_seat_index

-- uses: distinct_episodes, distinct_players
WITH joined AS (
    SELECT p.*, e.game_version, e.winner_team,
        (SELECT count(*) FROM game_players s WHERE s.episode_id = p.episode_id AND s.player_id = p.player_id)
            AS player_rows,
        (SELECT count(*) FROM game_episodes s WHERE s.episode_id = p.episode_id) AS episode_rows,
        (e.final_phase = 'Game Over' AND e.winner_team IN ('Villagers', 'Werewolves')
            AND e.terminated_with_agent_error IS FALSE) IS TRUE AS completed
    FROM distinct_players p
    LEFT JOIN distinct_episodes e ON e.episode_id = p.episode_id
)
SELECT episode_id, player_id, player_rows, episode_rows, completed,
    list_sort(list_distinct([
        if(is_alive_winner = (is_alive_final AND is_winner), NULL, 'alive_winner_consistent'),
        if(game_version IS NULL, 'episode_exists', NULL),
        if(model_name IS NULL OR role IS NULL OR team IS NULL, 'identity_present', NULL),
        if(is_winner IS NULL OR is_alive_final IS NULL, 'outcome_present', NULL),
        if(episode_rows <> 1, 'unique_episode', NULL),
        if(player_rows <> 1, 'unique_player', NULL),
        if(NOT completed OR is_winner = (team = winner_team), NULL, 'winner_matches_faction')
    ])) AS failed_rules
FROM joined

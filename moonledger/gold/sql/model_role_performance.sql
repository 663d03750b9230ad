-- uses: cohort_players
SELECT cohort_id, model_name, role, team, cohort_rules_json,
    count(*) AS player_appearances,
    count(DISTINCT episode_id) AS games_played,
    count(*) FILTER (is_winner) AS wins,
    count(*) FILTER (is_alive_final) AS survivors,
    count(*) FILTER (is_alive_winner) AS surviving_wins,
    avg(score) AS average_score,
    player_appearances - wins AS losses,
    wins / player_appearances AS win_rate,
    survivors / player_appearances AS survival_rate,
    surviving_wins / player_appearances AS surviving_win_rate,
    games_played >= 20 AS eligible_for_ranking
FROM cohort_players
GROUP BY cohort_id, model_name, role, team, cohort_rules_json

-- uses: cohort_players
SELECT cohort_id, team, one.model_name AS model_a, other.model_name AS model_b, cohort_rules_json,
    count(DISTINCT episode_id) AS games_played,
    count(DISTINCT episode_id) FILTER (one.is_winner) AS wins,
    games_played - wins AS losses,
    wins / games_played AS win_rate,
    games_played >= 20 AS eligible_for_ranking
FROM cohort_players one
JOIN cohort_players other USING (cohort_id, cohort_rules_json, episode_id, team)
WHERE one.player_id <> other.player_id AND one.model_name <= other.model_name
GROUP BY cohort_id, team, model_a, model_b, cohort_rules_json

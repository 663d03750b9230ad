-- uses: cohort_players
SELECT cohort_id, team, model_name, cohort_rules_json,
    count(DISTINCT episode_id) AS games_played,
    count(DISTINCT episode_id) FILTER (is_winner) AS wins,
    games_played - wins AS losses,
    wins / games_played AS win_rate,
    games_played >= 20 AS eligible_for_ranking
FROM cohort_players
GROUP BY cohort_id, team, model_name, cohort_rules_json

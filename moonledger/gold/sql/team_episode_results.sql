-- uses: cohort_players
SELECT cohort_id, episode_id, team, cohort_rules_json,
    count(*) AS team_size,
    bool_and(is_winner)::BIGINT AS team_win,
    count(*) FILTER (is_alive_final) AS survivors,
    list(DISTINCT model_name ORDER BY model_name) AS models,
    to_json(list({model_name: model_name, role: role} ORDER BY model_name, role))::VARCHAR AS lineup_json,
    sha256(lineup_json) AS lineup_id
FROM cohort_players
GROUP BY cohort_id, episode_id, team, cohort_rules_json

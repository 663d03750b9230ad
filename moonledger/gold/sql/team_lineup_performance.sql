-- uses: team_episode_results
SELECT cohort_id, team, lineup_id, lineup_json, cohort_rules_json,
    count(*) AS games_played,
    count(*) FILTER (team_win = 1) AS wins,
    games_played - wins AS losses,
    wins / games_played AS win_rate,
    games_played >= 20 AS eligible_for_ranking
FROM team_episode_results
GROUP BY cohort_id, team, lineup_id, lineup_json, cohort_rules_json

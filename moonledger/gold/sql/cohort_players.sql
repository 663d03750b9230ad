-- uses: game_cohorts
SELECT p.*, c.cohort_id, c.cohort_rules_json, c.winner_team, e.final_day
FROM game_players p JOIN game_cohorts c USING (episode_id) JOIN game_episodes e USING (episode_id)

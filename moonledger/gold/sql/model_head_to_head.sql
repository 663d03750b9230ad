-- uses: cohort_players
SELECT cohort_id, village.model_name AS village_model, wolves.model_name AS wolf_model,
    count(DISTINCT episode_id) AS games_played,
    count(DISTINCT episode_id) FILTER (winner_team = 'Villagers') AS village_wins,
    games_played - village_wins AS wolf_wins,
    village_wins / games_played AS village_win_rate,
    games_played >= 20 AS eligible_for_ranking
FROM cohort_players village
JOIN cohort_players wolves USING (cohort_id, episode_id, winner_team)
WHERE village.team = 'Villagers' AND wolves.team = 'Werewolves'
GROUP BY cohort_id, village_model, wolf_model

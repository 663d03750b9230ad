-- uses: cohort_players
SELECT cohort_id, seat_index, model_name,
    count(*) AS player_appearances,
    count(*) FILTER (team = 'Werewolves') AS wolf_appearances,
    count(*) FILTER (is_winner) AS wins,
    count(*) FILTER (is_alive_final) AS survivors,
    wins / player_appearances AS win_rate,
    survivors / player_appearances AS survival_rate
FROM cohort_players
GROUP BY cohort_id, seat_index, ROLLUP (model_name)

-- uses: model_overall_performance, seat_performance, model_pair_performance
SELECT 'overall' AS page, cohort_id, model_name, NULL AS partner_model, NULL AS team, NULL AS seat_index,
    player_appearances AS sample_size, wins, win_rate, survival_rate, eligible_for_ranking
FROM model_overall_performance
UNION ALL
SELECT if(model_name IS NULL, 'seats', 'model_seats'), cohort_id, model_name, NULL, NULL, seat_index,
    player_appearances, wins, win_rate, survival_rate, player_appearances >= 20
FROM seat_performance
UNION ALL
SELECT 'pairs', cohort_id, model_a, model_b, team, NULL, games_played, wins, win_rate, NULL, eligible_for_ranking
FROM model_pair_performance

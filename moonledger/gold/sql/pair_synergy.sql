-- uses: model_pair_performance, model_team_performance
SELECT p.cohort_id, p.team, p.model_a, p.model_b, p.games_played, p.win_rate,
    (a.win_rate + b.win_rate) / 2 AS expected_win_rate,
    p.win_rate / nullif(expected_win_rate, 0) AS lift,
    p.eligible_for_ranking
FROM model_pair_performance p
JOIN model_team_performance a ON a.cohort_id = p.cohort_id AND a.team = p.team AND a.model_name = p.model_a
JOIN model_team_performance b ON b.cohort_id = p.cohort_id AND b.team = p.team AND b.model_name = p.model_b

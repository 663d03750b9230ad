-- uses: game_cohorts, model_overall_performance
WITH ranked AS (SELECT * FROM model_overall_performance WHERE eligible_for_ranking)
SELECT cohort_id, model_name, games_played, win_rate, role_balanced_win_rate, eligible_for_ranking,
    (SELECT count(*) FROM game_cohorts c WHERE c.cohort_id = m.cohort_id) AS cohort_games,
    (SELECT count(*) FROM ranked r WHERE r.cohort_id = m.cohort_id) AS ranked_models,
    CASE WHEN eligible_for_ranking THEN
        (SELECT 1 + count(*) FROM ranked r WHERE r.cohort_id = m.cohort_id AND r.win_rate > m.win_rate)::INT
    END AS win_rank
FROM model_overall_performance m

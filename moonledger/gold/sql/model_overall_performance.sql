-- uses: cohort_players, model_role_performance
WITH by_seat AS (
    SELECT cohort_id, model_name, cohort_rules_json,
        count(*) AS player_appearances,
        count(DISTINCT episode_id) AS games_played,
        count(*) FILTER (is_winner) AS wins,
        count(*) FILTER (is_alive_final) AS survivors,
        count(*) FILTER (is_alive_winner) AS surviving_wins,
        avg(score) AS average_score,
        player_appearances - wins AS losses,
        wins / player_appearances AS win_rate,
        survivors / player_appearances AS survival_rate,
        surviving_wins / player_appearances AS surviving_win_rate,
        games_played >= 20 AS eligible_for_ranking
    FROM cohort_players
    GROUP BY cohort_id, model_name, cohort_rules_json
), by_game AS (
    SELECT cohort_id, model_name, avg(won) AS episode_equal_win_rate
    FROM (SELECT cohort_id, model_name, episode_id, avg(is_winner::INT) AS won FROM cohort_players GROUP BY ALL)
    GROUP BY ALL
), by_role AS (
    SELECT cohort_id, model_name,
        avg(win_rate) AS role_balanced_win_rate,
        list(DISTINCT role ORDER BY role) AS roles_observed,
        min(games_played) AS min_games_in_observed_role
    FROM model_role_performance
    GROUP BY ALL
)
SELECT * FROM by_seat JOIN by_game USING (cohort_id, model_name) JOIN by_role USING (cohort_id, model_name)

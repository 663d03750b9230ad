-- uses: cohort_players
WITH dated AS (
    SELECT episode_id,
        make_timestamptz(epoch_us(date_trunc('week', make_timestamp(epoch_us(max(created_at)))))) AS week_start
    FROM game_events
    WHERE created_at IS NOT NULL
    GROUP BY episode_id
), weekly AS (
    SELECT cohort_id, model_name, week_start,
        count(DISTINCT episode_id) AS games_played, count(*) AS player_appearances, count(*) FILTER (is_winner) AS wins
    FROM cohort_players JOIN dated USING (episode_id)
    GROUP BY ALL
)
SELECT *,
    wins / player_appearances AS win_rate,
    (sum(games_played) OVER to_date)::BIGINT AS cumulative_games,
    sum(wins) OVER to_date / sum(player_appearances) OVER to_date AS cumulative_win_rate
FROM weekly
WINDOW to_date AS (PARTITION BY cohort_id, model_name ORDER BY week_start)

-- uses: silver_source_selection, silver_events, distinct_players, validated_players
WITH rules (rule, layer, unit) AS (
    VALUES ('one_source_per_episode', 'silver', 'source'), ('valid_event_timestamp', 'silver', 'event'),
        ('unique_player', 'gold', 'player'), ('unique_episode', 'gold', 'player'), ('episode_exists', 'gold', 'player'),
        ('identity_present', 'gold', 'player'), ('outcome_present', 'gold', 'player'),
        ('alive_winner_consistent', 'gold', 'player'), ('winner_matches_faction', 'gold', 'completed player'),
        ('consistent_team_outcomes', 'gold', 'team')
), examined (rule, episode_id, broken) AS (
    SELECT 'one_source_per_episode', episode_id, status = 'conflict' FROM silver_source_selection WHERE status <> 'copy'
    UNION ALL
    SELECT 'valid_event_timestamp', episode_id, created_at_raw IS NOT NULL AND created_at IS NULL FROM silver_events
    UNION ALL
    SELECT rule, episode_id, list_contains(failed_rules, rule)
    FROM validated_players JOIN rules ON unit = 'player' OR (unit = 'completed player' AND completed)
    UNION ALL
    SELECT 'consistent_team_outcomes', episode_id, count(DISTINCT is_winner) <> 1
    FROM validated_players JOIN distinct_players USING (episode_id, player_id)
    WHERE completed AND team IS NOT NULL
    GROUP BY episode_id, team
)
SELECT rule, layer,
    count(episode_id) AS checked,
    count(*) FILTER (broken) AS failed,
    count(DISTINCT episode_id) FILTER (broken) AS failed_episodes,
    failed = 0 AS passed
FROM rules LEFT JOIN examined USING (rule)
GROUP BY rule, layer

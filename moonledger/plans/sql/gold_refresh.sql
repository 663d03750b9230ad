-- uses: model_overall_performance, model_team_performance, model_pair_performance, team_lineup_performance
-- uses: model_role_performance, team_episode_results, game_timeline
SELECT dataset, 'gold' AS quality, row_count, eligible_rows
FROM (
    SELECT 'model_role_performance', count(*), count(*) FILTER (games_played >= 5) FROM model_role_performance
    UNION ALL
    SELECT 'model_overall_performance', count(*), count(*) FILTER (games_played >= 5) FROM model_overall_performance
    UNION ALL
    SELECT 'team_episode_results', count(*), NULL FROM team_episode_results
    UNION ALL
    SELECT 'model_team_performance', count(*), count(*) FILTER (games_played >= 5) FROM model_team_performance
    UNION ALL
    SELECT 'model_pair_performance', count(*), count(*) FILTER (games_played >= 5) FROM model_pair_performance
    UNION ALL
    SELECT 'team_lineup_performance', count(*), count(*) FILTER (games_played >= 5) FROM team_lineup_performance
    UNION ALL
    SELECT 'game_timeline', count(*), NULL FROM game_timeline
) AS counted (dataset, row_count, eligible_rows)

-- uses: actions_with_model
SELECT model_name, action_type,
    count(*) AS actions,
    count(DISTINCT episode_id) AS games,
    count(nullif(error, '')) AS error_count,
    count(a.reported_cost) AS priced_actions,
    sum(a.prompt_tokens)::BIGINT AS prompt_tokens,
    sum(a.completion_tokens)::BIGINT AS completion_tokens,
    sum(a.reported_cost) AS reported_cost,
    avg(a.reported_cost) AS cost_per_action,
    error_count / actions AS error_rate
FROM actions_with_model a
GROUP BY model_name, action_type

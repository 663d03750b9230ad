-- uses: actions_with_model, distinct_episodes
SELECT episode_id, step_index, seat_index, actor_id, action_type, error, model_name, terminated_with_agent_error
FROM actions_with_model LEFT JOIN distinct_episodes USING (episode_id)
WHERE length(error) > 0

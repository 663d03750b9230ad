-- uses: distinct_actions, distinct_events
WITH known (action_type, event_name, variant) AS (
    VALUES ('ChatAction', 'discussion', 'ChatDataEntry'), ('VoteAction', 'vote_action', 'dict'),
        ('EliminateProposalAction', 'eliminate_proposal_action', 'dict'),
        ('HealAction', 'heal_action', 'DoctorHealActionDataEntry'),
        ('InspectAction', 'inspect_action', 'SeerInspectActionDataEntry'), ('NoOpAction', 'no_op_action', 'dict')
)
SELECT episode_id, action_type, action_count,
    if(variant IS NULL, NULL, count(entry_index)) AS named_events,
    if(variant IS NULL, NULL, count(*) FILTER (data_type = variant AND (public OR action_type <> 'ChatAction')))
        AS variant_events,
    variant_events = action_count AS balanced
FROM (SELECT episode_id, action_type, count(*) AS action_count FROM distinct_actions GROUP BY ALL)
LEFT JOIN known USING (action_type)
LEFT JOIN distinct_events USING (episode_id, event_name)
GROUP BY episode_id, action_type, action_count, variant

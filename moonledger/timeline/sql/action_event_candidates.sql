-- uses: distinct_actions, distinct_events
WITH logged_as (action_type, event_name) AS (
    VALUES ('ChatAction', 'discussion'), ('VoteAction', 'vote_action'),
        ('EliminateProposalAction', 'eliminate_proposal_action'), ('HealAction', 'heal_action'),
        ('InspectAction', 'inspect_action'), ('NoOpAction', 'no_op_action')
), logged AS (
    SELECT * EXCLUDE (day, phase), batch_index AS step_index, payload ->> 'actor_id' AS actor_id
    FROM distinct_events JOIN logged_as USING (event_name)
)
SELECT episode_id, step_index, seat_index, action_type, batch_index, entry_index, data_type, created_at, detailed_phase
FROM distinct_actions JOIN logged USING (episode_id, step_index, action_type, actor_id)
WHERE target_id IS NOT DISTINCT FROM (payload ->> 'target_id')
    AND if(event_name = 'discussion', message IS NOT DISTINCT FROM (payload ->> 'message'), true)

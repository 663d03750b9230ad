-- uses: distinct_actions, action_event_matches, turn_order_intervals
WITH placed AS (
    SELECT episode_id, step_index, seat_index, a.actor_id, day, phase,
        [step_index, coalesce(entry_index, -1)] AS place,
        CASE a.action_type
            WHEN 'ChatAction' THEN 'discussion'
            WHEN 'VoteAction' THEN if(phase = 'Night', 'wolf_vote', 'village_vote')
            WHEN 'EliminateProposalAction' THEN 'wolf_vote'
            WHEN 'HealAction' THEN 'heal'
            WHEN 'InspectAction' THEN 'inspect'
            ELSE a.action_type
        END AS action_category
    FROM distinct_actions a JOIN action_event_matches USING (episode_id, step_index, seat_index)
), slotted AS (
    SELECT DISTINCT ON (p.episode_id, p.step_index, p.seat_index) p.*,
        coalesce(o.batch_index || ':' || o.entry_index, 'unrecorded') AS session_key,
        list_position(o.player_order, p.actor_id) - 1 AS protocol_slot
    FROM placed p
    LEFT JOIN turn_order_intervals o ON o.episode_id = p.episode_id AND o.order_category = p.action_category
        AND o.day IS NOT DISTINCT FROM p.day AND o.phase IS NOT DISTINCT FROM p.phase
        AND [o.batch_index, o.entry_index] < p.place
    ORDER BY o.batch_index DESC, o.entry_index DESC
), histories AS (
    SELECT *,
        list(protocol_slot)
            OVER (PARTITION BY episode_id, day, phase, action_category, session_key ORDER BY place, seat_index) AS slots
    FROM slotted
)
SELECT episode_id, step_index, seat_index, action_category, session_key, protocol_slot,
    if(protocol_slot IS NULL, NULL, len([i FOR i IN range(1, len(slots)) IF slots[i + 1] <= slots[i]])) AS action_round
FROM histories

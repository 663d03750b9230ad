-- uses: distinct_events
WITH announced AS (
    SELECT episode_id, batch_index, entry_index, day, phase,
        if(event_name = 'discussion_order', 'discussion', if(phase = 'Night', 'wolf_vote', 'village_vote'))
            AS order_category,
        if(json_type(payload, '$.chat_order_of_player_ids') = 'ARRAY',
           payload ->> '$.chat_order_of_player_ids[*]', payload ->> '$.vote_order_of_player_ids[*]') AS player_order
    FROM distinct_events
    WHERE event_name IN ('discussion_order', 'vote_order')
), kept AS (
    SELECT episode_id, batch_index, min(entry_index) AS entry_index, day, phase, order_category, player_order
    FROM announced
    WHERE len(player_order) > 0
    GROUP BY ALL
)
SELECT *, lead(batch_index) OVER scope AS next_batch_index, lead(entry_index) OVER scope AS next_entry_index
FROM kept
WINDOW scope AS (PARTITION BY episode_id, day, phase, order_category ORDER BY batch_index, entry_index)

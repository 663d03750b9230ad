-- uses: distinct_events
WITH told AS (
    SELECT *,
        data_type IS NOT DISTINCT FROM 'DayExileElectedDataEntry' AS is_exile,
        payload ->> if(event_name = 'vote_result', 'elected_target_player_id', if(is_exile, 'elected_player_id',
            if(event_name = 'elimination', 'eliminated_player_id', 'saved_player_id'))) AS target_id
    FROM distinct_events
    WHERE event_name IN ('vote_result', 'elimination', 'heal_result')
), kept AS (
    SELECT DISTINCT ON (episode_id, batch_index, day, phase, event_name, target_id, data_json) *
    FROM told
    ORDER BY public IS NOT TRUE, entry_index
), kinds (marker_kind, logged_as, effect) AS (
    VALUES ('vote_result', 'vote_result', 'Elected'), ('save', 'heal_result', 'Saved'),
        ('elimination', 'elimination', 'Eliminated')
)
SELECT episode_id, batch_index, entry_index, marker_kind, event_name, day, phase, target_id,
    if(target_id IS NULL, 'Outcome has no structured player target', if(target_id = '-1', 'No target selected', effect))
        AS outcome_type,
    description
FROM kept JOIN kinds ON if(is_exile, marker_kind <> 'save', logged_as = event_name)

-- uses: visible_markers
WITH grouped AS (
    SELECT episode_id, group_id, action_label, action_round,
        ifnull(phase, 'Unknown') || ' ' || ifnull(day::VARCHAR, '?') AS phase_label,
        min([step_index, ifnull(entry_index, -1),
             list_position(['action', 'vote_result', 'save', 'elimination'], marker_kind)]) AS place,
        count(*) AS markers
    FROM visible_markers
    GROUP BY ALL
), numbered AS (
    SELECT *, rank() OVER (PARTITION BY episode_id ORDER BY place, group_id) AS number FROM grouped
)
SELECT episode_id, group_id, (number - 1)::INT AS group_order,
    format('{} · {} · {}{}', format('{:03d}', number)[:3], phase_label, action_label,
           ifnull(' ' || (action_round + 1), '')) AS group_label,
    phase_label, markers
FROM numbered

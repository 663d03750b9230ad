-- uses: timeline_outcome_markers, vote_session_tallies
WITH announced AS (
    SELECT episode_id, batch_index, entry_index, day, phase,
        ifnull(nullif(regexp_extract(grouping_status, '\d+:\d+'), ''), 'unrecorded') AS session_key,
        target_id AS elected_id, action_category
    FROM timeline_outcome_markers
    WHERE marker_kind = 'vote_result'
), counted AS (
    SELECT a.* EXCLUDE (action_category),
        count(t.votes) AS leaders, ifnull(max(t.votes), 0) AS leading_votes,
        count(*) FILTER (t.target_id = a.elected_id) = 1 AS led
    FROM announced a
    LEFT JOIN vote_session_tallies t ON t.episode_id = a.episode_id AND t.session_key = a.session_key
        AND t.action_category = a.action_category AND t.standing IN ('leader', 'tied')
        AND t.day IS NOT DISTINCT FROM a.day AND t.phase IS NOT DISTINCT FROM a.phase
    GROUP BY ALL
)
SELECT * EXCLUDE (led),
    if(elected_id IS NULL OR session_key = 'unrecorded', NULL, led OR (elected_id = '-1' AND leaders <> 1)) AS agrees
FROM counted

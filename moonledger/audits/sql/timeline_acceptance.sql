-- uses: distinct_actions, game_timeline
SELECT episode_id,
    count(action_id) AS actions,
    count(*) FILTER (marker_kind = 'vote_result') AS elections,
    count(*) FILTER (marker_kind = 'save') AS saves,
    count(*) FILTER (marker_kind = 'elimination') AS eliminations,
    count(*) FILTER (marker_kind = 'roster') AS anchors,
    count(DISTINCT group_id) AS marker_groups,
    count(action_id) FILTER (timestamp_status = 'No matching action event') AS unmatched,
    count(action_id) FILTER (action_round IS NULL) AS without_round,
    count(action_id) FILTER (target_id = '-1') AS abstentions,
    count(*) FILTER (marker_kind = 'vote_result' AND display_player_id = '__game__') AS undecided,
    count(action_id) = (SELECT count(*) FROM distinct_actions a WHERE a.episode_id = t.episode_id) AS actions_kept_once,
    count(DISTINCT marker_id) = count(*) AS unique_markers,
    count(DISTINCT [group_id, display_player_id]) FILTER (action_id IS NOT NULL) = count(action_id) AS no_overlap
FROM game_timeline t
GROUP BY episode_id

-- uses: timeline_action_markers, timeline_outcome_markers
SELECT * FROM timeline_action_markers UNION ALL BY NAME SELECT * FROM timeline_outcome_markers

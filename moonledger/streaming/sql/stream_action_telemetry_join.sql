-- uses: action_event_candidates
SELECT episode_id, step_index, seat_index, entry_index, action_type, data_type, created_at FROM action_event_candidates

SELECT DISTINCT *, CASE WHEN json_valid(data_json) THEN data_json::JSON END AS payload FROM game_events

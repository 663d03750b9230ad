WITH seats AS (
    SELECT source_sha256, unnest(players) AS seat
    FROM (SELECT DISTINCT ON (source_sha256) source_sha256, episodes[1] AS episode, players FROM episode_bundles)
    WHERE episode.final_phase = 'Game Over' AND episode.winner_team IN ('Villagers', 'Werewolves')
        AND episode.terminated_with_agent_error IS FALSE
)
SELECT seat.model_name AS model_name, seat.team AS team,
    count(*) AS player_appearances,
    count(DISTINCT source_sha256) AS games_played,
    count(*) FILTER (seat.is_winner) AS wins,
    count(*) FILTER (seat.is_alive_final) AS survivors,
    wins / player_appearances AS win_rate
FROM seats
WHERE seat.model_name IS NOT NULL AND seat.team IS NOT NULL
GROUP BY 1, 2

-- uses: distinct_actions, distinct_players
WITH RECURSIVE weights AS (
    SELECT episode_id, voter.player_id AS voter_id, target.player_id AS player_id,
        (SELECT count(*) FROM distinct_actions a
         WHERE a.episode_id = voter.episode_id AND a.actor_id = voter.player_id AND a.target_id = target.player_id
             AND a.actor_id <> a.target_id
             AND a.action_type = 'VoteAction' AND a.phase IS DISTINCT FROM 'Night') AS votes
    FROM distinct_players voter JOIN distinct_players target USING (episode_id)
), shares AS (
    SELECT *, count(*) OVER sender AS players,
        ifnull(votes / nullif(sum(votes) OVER sender, 0), 1 / count(*) OVER sender) AS share
    FROM weights
    WINDOW sender AS (PARTITION BY episode_id, voter_id)
), scores (iteration, episode_id, player_id, suspicion) AS (
    SELECT DISTINCT 0, episode_id, player_id, 1 / players FROM shares
    UNION ALL
    SELECT iteration + 1, s.episode_id, s.player_id, 0.15 / any_value(players) + 0.85 * sum(suspicion * share)
    FROM scores JOIN shares s ON s.episode_id = scores.episode_id AND s.voter_id = scores.player_id
    WHERE iteration < 15
    GROUP BY 1, 2, 3
)
SELECT episode_id, player_id, sum(votes)::BIGINT AS votes_received, any_value(suspicion) AS suspicion
FROM scores JOIN weights USING (episode_id, player_id)
WHERE iteration = 15
GROUP BY ALL

-- uses: distinct_actions, distinct_players
WITH RECURSIVE named AS (
    SELECT a.episode_id, a.day, a.target_id, a.actor_id
    FROM distinct_actions a JOIN distinct_players p ON p.episode_id = a.episode_id AND p.player_id = a.actor_id
    WHERE a.action_type = 'VoteAction' AND a.phase IS DISTINCT FROM 'Night' AND a.target_id <> '-1'
), links AS (
    SELECT episode_id, one.actor_id AS member, other.actor_id AS ally
    FROM named one JOIN named other USING (episode_id, day, target_id)
    GROUP BY ALL
    HAVING count(DISTINCT day) >= 2
), reached (episode_id, player_id, member) AS (
    SELECT episode_id, player_id, player_id FROM distinct_players
    UNION
    SELECT episode_id, player_id, ally FROM reached JOIN links USING (episode_id, member)
)
SELECT r.episode_id, r.player_id,
    min(member) AS bloc_id, count(*) AS bloc_size, count(*) FILTER (team = 'Werewolves') AS bloc_wolves
FROM reached r JOIN distinct_players p ON p.episode_id = r.episode_id AND p.player_id = r.member
GROUP BY ALL

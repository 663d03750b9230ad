-- uses: distinct_actions, action_rounds
WITH tallies AS (
    SELECT episode_id, day, phase, action_category, session_key, target_id, count(*) AS votes
    FROM distinct_actions JOIN action_rounds USING (episode_id, step_index, seat_index)
    WHERE action_category IN ('village_vote', 'wolf_vote')
    GROUP BY ALL
), ballots AS (
    SELECT *,
        (sum(votes) OVER ballot)::BIGINT AS session_votes,
        list(votes) FILTER (target_id <> '-1') OVER ballot AS field
    FROM tallies
    WINDOW ballot AS (PARTITION BY episode_id, day, phase, action_category, session_key)
)
SELECT * EXCLUDE (field),
    CASE
        WHEN ifnull(target_id, '-1') = '-1' THEN 'no_target'
        WHEN votes < list_max(field) THEN 'behind'
        WHEN len([rival FOR rival IN field IF rival = votes]) = 1 THEN 'leader'
        ELSE 'tied'
    END AS standing
FROM ballots

-- uses: cohort_players
WITH RECURSIVE seats AS (
    SELECT cohort_id, episode_id, winner_team, team,
        if(NOT is_alive_final AND eliminated_during_day >= 0,
           2 * eliminated_during_day + list_position(['Day', 'Night'], eliminated_during_phase), NULL) AS leaves_at
    FROM cohort_players
), states AS (
    SELECT DISTINCT cohort_id, episode_id, winner_team,
        [count(*) FILTER (team = 'Werewolves' AND (leaves_at <= moment) IS NOT TRUE),
         count(*) FILTER (team = 'Villagers' AND (leaves_at <= moment) IS NOT TRUE)] AS state
    FROM seats JOIN (SELECT DISTINCT episode_id, unnest([0, leaves_at]) AS moment FROM seats) USING (episode_id)
    GROUP BY cohort_id, episode_id, winner_team, moment
), visits AS (
    SELECT *, lead(state) OVER (PARTITION BY episode_id ORDER BY state DESC) AS next_state,
        1 / count(*) OVER (PARTITION BY cohort_id, state) AS weight
    FROM states
), moves AS (
    SELECT cohort_id, state, next_state, sum(weight) AS weight FROM visits GROUP BY ALL
), paths_to_victory (cohort_id, state, chance) AS (
    SELECT cohort_id, state, weight FROM visits WHERE next_state IS NULL AND winner_team = 'Villagers'
    UNION ALL
    SELECT m.cohort_id, m.state, sum(m.weight * p.chance)
    FROM paths_to_victory p JOIN moves m ON m.cohort_id = p.cohort_id AND m.next_state = p.state
    GROUP BY 1, 2
)
SELECT cohort_id, state[1] AS wolves_alive, state[2] AS villagers_alive,
    count(*) AS games_reached,
    count(*) FILTER (next_state IS NULL) AS games_ended,
    (SELECT ifnull(sum(chance), 0) FROM paths_to_victory p WHERE p.cohort_id = v.cohort_id AND p.state = v.state)
        AS village_win_probability
FROM visits v
GROUP BY cohort_id, state

-- uses: validated_players
WITH admitted AS (
    SELECT episode_id FROM validated_players GROUP BY ALL HAVING bool_and(completed AND len(failed_rules) = 0)
), rosters AS (
    SELECT episode_id, count(*) AS player_count,
        to_json(list({team: team, role: role, role_params_json: role_params_json}
                     ORDER BY team, role, role_params_json))::VARCHAR AS roster_rules_json
    FROM game_players JOIN admitted USING (episode_id)
    GROUP BY ALL
)
SELECT episode_id, winner_team, player_count, roster_rules_json,
    to_json({
        game_version: game_version,
        module_version: module_version,
        schema_version: schema_version,
        roster_rules_json: roster_rules_json,
        day_exile_reveal_level: configuration_json ->> 'day_exile_reveal_level',
        night_elimination_reveal_level: configuration_json ->> 'night_elimination_reveal_level',
        day_voting_protocol: configuration_json ->> 'day_voting_protocol',
        discussion_protocol: configuration_json ->> 'discussion_protocol',
        night_vote_protocol: configuration_json ->> 'night_vote_protocol',
        randomize_ids: configuration_json ->> 'randomize_ids',
        randomize_roles: configuration_json ->> 'randomize_roles',
        episodeSteps: configuration_json ->> 'episodeSteps',
        actTimeout: configuration_json ->> 'actTimeout',
        runTimeout: configuration_json ->> 'runTimeout',
        maxLogLength: configuration_json ->> 'maxLogLength'
    })::VARCHAR AS cohort_rules_json,
    sha256(cohort_rules_json) AS cohort_id
FROM rosters
JOIN (
    SELECT * REPLACE (CASE WHEN json_valid(configuration_json) THEN configuration_json END AS configuration_json)
    FROM game_episodes
) USING (episode_id)

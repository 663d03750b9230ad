-- uses: cohort_players
WITH exits AS (
    SELECT cohort_id, model_name, role, if(is_alive_final, final_day, eliminated_during_day) AS day,
        count(*) FILTER (NOT is_alive_final) AS eliminated, count(*) FILTER (is_alive_final) AS censored
    FROM cohort_players
    WHERE day >= 0
    GROUP BY ALL
), risks AS (
    SELECT cohort_id, model_name, role, day,
        (sum(eliminated + censored) OVER (PARTITION BY cohort_id, model_name, role ORDER BY day DESC))::BIGINT
            AS at_risk,
        eliminated, censored
    FROM exits
)
SELECT *, product(1 - eliminated / at_risk) OVER (PARTITION BY cohort_id, model_name, role ORDER BY day) AS survival
FROM risks

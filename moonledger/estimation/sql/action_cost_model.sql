-- uses: actions_with_model
WITH metered AS (
    SELECT model_name, prompt_tokens::HUGEINT AS p, completion_tokens::HUGEINT AS c, reported_cost AS y
    FROM actions_with_model
    WHERE model_name IS NOT NULL AND prompt_tokens IS NOT NULL AND completion_tokens IS NOT NULL
), prices AS (
    SELECT model_name,
        nullif(sum(p * p) * sum(c * c) - sum(p * c) * sum(p * c), 0) AS determinant,
        (sum(p * y) * sum(c * c) - sum(c * y) * sum(p * c)) / determinant AS prompt_price,
        (sum(c * y) * sum(p * p) - sum(p * y) * sum(p * c)) / determinant AS completion_price
    FROM metered
    WHERE y > 0
    GROUP BY model_name
    HAVING count(*) >= 20
)
SELECT model_name,
    count(*) FILTER (y > 0) AS training_actions,
    count(*) FILTER (y IS NULL) AS unpriced_actions,
    prompt_price, completion_price,
    sum((y IS NULL)::INT * (prompt_price * p + completion_price * c)) AS estimated_missing_cost
FROM metered LEFT JOIN prices USING (model_name)
GROUP BY ALL

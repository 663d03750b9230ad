-- uses: distinct_actions
SELECT message, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM distinct_actions
WHERE action_type = 'ChatAction' AND message IS NOT NULL
GROUP BY message
QUALIFY 200 * estimated_count >= total_messages

-- uses: logical_keys
SELECT *, count(*) AS duplicate_count FROM logical_keys GROUP BY ALL HAVING duplicate_count > 1

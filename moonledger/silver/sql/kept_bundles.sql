-- uses: silver_source_selection
SELECT * FROM episode_bundles
WHERE source_path IN (SELECT source_path FROM silver_source_selection WHERE status = 'kept')

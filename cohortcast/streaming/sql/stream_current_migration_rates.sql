-- The last edit of each migration rate.
-- uses: current_migration
SELECT * RENAME (race_ethn AS race) FROM current_migration

-- Raw host rows whose creation and update times are equal.
SELECT id, created_at, updated_at FROM raw_hosts
WHERE created_at IS NOT NULL AND updated_at IS NOT NULL AND created_at = updated_at

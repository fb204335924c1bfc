-- Each subject's row with the highest version.
SELECT subject, version, schema_id, schema FROM schema_registry
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY version DESC) = 1

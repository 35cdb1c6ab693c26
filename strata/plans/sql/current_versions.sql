SELECT 'current' AS version_type, NULL::TIMESTAMPTZ AS start_period, NULL::TIMESTAMPTZ AS end_period, w.*
FROM wells w

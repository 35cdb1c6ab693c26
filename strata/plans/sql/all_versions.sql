SELECT 'current' AS version_type, NULL::TIMESTAMPTZ AS start_period, NULL::TIMESTAMPTZ AS end_period, w.*
FROM wells w
UNION ALL
SELECT 'historical', h.sys_from, h.sys_to, w.*
FROM wells_history h JOIN wells w ON h.uwi = w.uwi

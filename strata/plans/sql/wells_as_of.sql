SELECT 'current' AS source, w.*, NULL::TIMESTAMPTZ AS sys_to
FROM wells w WHERE sys_from <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
UNION ALL
SELECT 'history', h.* FROM (SELECT DISTINCT * FROM wells_history) h
WHERE sys_from <= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND sys_to >= TIMESTAMPTZ '2024-06-30 00:00:00+00'

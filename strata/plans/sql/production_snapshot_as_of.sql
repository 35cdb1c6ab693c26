SELECT 'current' AS source, record_id, well_id, date, liquid, water, gas, sys_from, sys_to
FROM well_production_records WHERE sys_from <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
UNION ALL
SELECT 'history', record_id, well_id, date, liquid, water, gas, sys_from, sys_to
FROM well_production_records_history
WHERE sys_from <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND sys_to >= TIMESTAMPTZ '2025-01-01 00:00:00+00'

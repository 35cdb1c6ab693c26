SELECT 'historical' AS version_type, h.sys_from AS start_period, h.sys_to AS end_period, w.*
FROM wells_history h JOIN wells w ON h.uwi = w.uwi

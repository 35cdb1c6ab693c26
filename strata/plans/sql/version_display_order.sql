WITH v AS (
  SELECT uwi, 'current' AS version_type, NULL::TIMESTAMPTZ AS start_period, NULL::TIMESTAMPTZ AS end_period FROM wells
  UNION ALL
  SELECT w.uwi, 'historical', h.sys_from, h.sys_to FROM wells_history h JOIN wells w ON h.uwi = w.uwi
)
SELECT uwi,
       CAST(row_number() OVER (PARTITION BY uwi ORDER BY (version_type = 'current') DESC,
                               end_period DESC NULLS LAST, start_period DESC) AS INTEGER) AS display_pos,
       version_type, start_period, end_period
FROM v

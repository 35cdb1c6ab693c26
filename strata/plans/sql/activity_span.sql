SELECT w.id, w.uwi, min(p.date) AS first_date, max(p.date) AS last_date, count(p.well_id) AS records
FROM wells w LEFT JOIN well_production_records p ON p.well_id = w.id
GROUP BY w.id, w.uwi

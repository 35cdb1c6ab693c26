SELECT w.id, w.uwi, p.record_id, p.date, p.liquid
FROM wells w LEFT JOIN well_production_records p ON p.well_id = w.id

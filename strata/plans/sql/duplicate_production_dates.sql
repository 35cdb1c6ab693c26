SELECT well_id, date, count(*) AS records, list_sort(list(record_id)) AS record_ids, sum(liquid) AS total_liquid
FROM well_production_records WHERE date IS NOT NULL
GROUP BY well_id, date HAVING count(*) > 1

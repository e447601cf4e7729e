WITH b AS (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM inventory_snapshot),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS snapshot_date FROM b WHERE lo IS NOT NULL),
pairs AS (SELECT DISTINCT product_id, store_id FROM inventory_snapshot)
SELECT d.snapshot_date, p.product_id, p.store_id FROM days d CROSS JOIN pairs p
WHERE NOT EXISTS (SELECT 1 FROM inventory_snapshot i WHERE i.snapshot_date = d.snapshot_date
                  AND i.product_id IS NOT DISTINCT FROM p.product_id AND i.store_id IS NOT DISTINCT FROM p.store_id)

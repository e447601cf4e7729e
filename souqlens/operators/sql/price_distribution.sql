WITH v AS (SELECT category, CAST(price_aed AS DOUBLE) AS x FROM product_catalog
           WHERE category IS NOT NULL AND price_aed IS NOT NULL),
r AS (SELECT category, x, row_number() OVER (PARTITION BY category ORDER BY x) AS i,
        count(*) OVER (PARTITION BY category) AS n FROM v),
h AS (SELECT DISTINCT category, n, p,
        least(greatest(n * p + 0.5, 1.0), CAST(n AS DOUBLE)) AS pos FROM r, (VALUES (0.25), (0.5), (0.75)) t(p)),
q AS (SELECT h.category, h.p,
        max(CASE WHEN r.i = floor(h.pos) THEN r.x END)
        + (h.pos - floor(h.pos)) * (max(CASE WHEN r.i = least(floor(h.pos) + 1, h.n) THEN r.x END)
                                    - max(CASE WHEN r.i = floor(h.pos) THEN r.x END)) AS val
      FROM h JOIN r USING (category) GROUP BY h.category, h.p, h.pos),
s AS (SELECT category, max(val) FILTER (WHERE p = 0.25) AS q1, max(val) FILTER (WHERE p = 0.5) AS median,
        max(val) FILTER (WHERE p = 0.75) AS q3 FROM q GROUP BY category)
SELECT s.category, count(*) AS n, min(v.x) AS min, s.q1, s.median, s.q3, max(v.x) AS max,
  min(v.x) FILTER (WHERE v.x >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
  max(v.x) FILTER (WHERE v.x <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker
FROM s JOIN v USING (category) GROUP BY s.category, s.q1, s.median, s.q3

WITH dated AS (SELECT * FROM incidents WHERE occurred_at IS NOT NULL), grid AS (
    SELECT *, unnest(range(24)) AS hour
    FROM (SELECT *, unnest(range(1, 8)) AS weekday FROM (SELECT DISTINCT district FROM dated))
)
SELECT g.district, weekday, hour, count(id) AS total, count(*) FILTER (domestic) AS domestic_total,
       100 * count(id) / sum(count(id)) OVER (PARTITION BY g.district) AS share_pct
FROM grid g
LEFT JOIN dated d ON d.district IS NOT DISTINCT FROM g.district
    AND isodow(occurred_at) = weekday AND hour(occurred_at) = hour
GROUP BY g.district, weekday, hour

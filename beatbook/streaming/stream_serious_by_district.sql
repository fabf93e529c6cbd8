SELECT district, date_trunc('month', occurred_at)::DATE AS month_start, count(*) AS total,
       count(*) FILTER (c.serious) AS serious, count(*) FILTER (c.iucr IS NULL) AS unlisted
FROM (${payload_records}) p
LEFT JOIN offense_codes c ON c.iucr = p.iucr
WHERE occurred_at IS NOT NULL
GROUP BY district, month_start

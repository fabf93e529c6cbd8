WITH dated AS (
    SELECT id, district, occurred_at::DATE AS day FROM incidents
    WHERE occurred_at IS NOT NULL AND district IS NOT NULL
), calendar AS (
    SELECT district, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY district
), series AS (
    SELECT district, day, count(id) AS total
    FROM calendar LEFT JOIN dated USING (district, day) GROUP BY district, day
)
SELECT *, (sum(total) OVER week)::BIGINT AS week_total,
       CASE WHEN count(*) OVER earlier = 28 THEN avg(total) OVER earlier END AS baseline,
       CASE WHEN min(total) OVER earlier < max(total) OVER earlier
            THEN (total - baseline) / stddev_pop(total) OVER earlier END AS score
FROM series
WINDOW week AS (PARTITION BY district ORDER BY day ROWS 6 PRECEDING),
       earlier AS (PARTITION BY district ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)

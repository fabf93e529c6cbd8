WITH weeks AS (
    SELECT updated_at::DATE AS day,
           sum(count(*)) OVER (ORDER BY updated_at::DATE RANGE INTERVAL 6 DAYS PRECEDING) AS week
    FROM incidents
    GROUP BY updated_at::DATE
), watched AS (
    SELECT max(day) AS last_at FROM weeks WHERE week >= 0.1 * (SELECT median(week) FROM weeks)
), firsts AS (
    SELECT DISTINCT ON (id) *,
           min(updated_at) FILTER (arrest) OVER (PARTITION BY id) AS arrested_at
    FROM incidents JOIN watched ON updated_at::DATE <= last_at
    ORDER BY updated_at
), exits AS (
    SELECT primary_type, coalesce(arrested_at, last_at)::DATE - updated_at::DATE AS days,
           count(*) AS ended, count(arrested_at) AS arrests
    FROM firsts
    WHERE NOT arrest
    GROUP BY ALL
), risks AS (
    SELECT *, arrests / sum(ended) OVER (PARTITION BY primary_type ORDER BY days DESC) AS risk
    FROM exits
)
SELECT primary_type, within_days, sum(ended)::BIGINT AS open_cases,
       coalesce(sum(arrests) FILTER (days <= within_days), 0)::BIGINT AS arrests,
       100 - 100 * coalesce(product(1 - risk) FILTER (days <= within_days), 1) AS arrest_pct
FROM (SELECT *, unnest([7, 30, 90, 365]::BIGINT[]) AS within_days FROM risks)
GROUP BY primary_type, within_days

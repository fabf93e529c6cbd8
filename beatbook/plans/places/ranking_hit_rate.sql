WITH ranked AS (
    SELECT year(occurred_at) AS year, block, count(*) AS total,
           row_number() OVER (PARTITION BY year(occurred_at) ORDER BY count(*) DESC, block) AS rank
    FROM incidents
    WHERE block NOT NULL AND occurred_at NOT NULL AND arrest IS NOT false
    GROUP BY 1, 2
), listed AS (
    SELECT now.*, before.rank AS previous_rank, unnest([10, 100, 1000]::BIGINT[]) AS list_size
    FROM ranked AS now
    LEFT JOIN ranked AS before ON before.block = now.block AND before.year = now.year - 1
    WHERE now.year - 1 IN (SELECT year FROM ranked)
)
SELECT year, list_size, sum(total)::BIGINT AS total,
       sum(if(previous_rank <= list_size, total, 0))::BIGINT AS hits,
       100 * hits / sum(listed.total) AS hit_pct,
       100 * sum(if(rank <= list_size, listed.total, 0)) / sum(listed.total) AS best_pct
FROM listed
GROUP BY year, list_size

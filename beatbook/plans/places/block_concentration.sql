SELECT block, total, row_number() OVER ranking AS rank,
       (sum(total) OVER ranking)::BIGINT AS running_total,
       100 * running_total / sum(total) OVER () AS incident_pct,
       100 * rank / count(*) OVER () AS block_pct
FROM (SELECT block, count(*) AS total FROM incidents WHERE block IS NOT NULL GROUP BY block)
WINDOW ranking AS (ORDER BY total DESC, block)

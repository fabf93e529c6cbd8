WITH RECURSIVE entries AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY block, year(occurred_at)) AS basket, primary_type
    FROM incidents
    WHERE block IS NOT NULL AND occurred_at IS NOT NULL AND primary_type IS NOT NULL
), shares AS (
    SELECT *, max(basket) OVER () AS all_baskets,
           count(*) OVER (PARTITION BY primary_type) / all_baskets AS share
    FROM entries
), found (basket, types, expected, all_baskets) AS (
    SELECT basket, [primary_type], share, all_baskets FROM shares
    UNION ALL
    SELECT basket, list_append(types, primary_type), expected * share, found.all_baskets
    FROM found JOIN shares USING (basket)
    WHERE primary_type > types[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY types, primary_type) >= found.all_baskets
)
SELECT array_to_string(types, '|') AS type_set, len(types) AS set_size, count(*) AS baskets,
       count(*) / max(all_baskets) / max(expected) AS lift
FROM found
WHERE len(types) >= 2
GROUP BY types

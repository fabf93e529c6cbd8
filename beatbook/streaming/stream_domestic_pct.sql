SELECT coalesce((20000 * count(*) FILTER (flag) // nullif(count(flag), 0) + 1) // 2 / 100, 0)
           AS domestic_pct
FROM (${unwrapped_messages})
WHERE topic = 'crime2k18'

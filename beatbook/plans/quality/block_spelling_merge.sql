-- DuckDB maps each letter to one capital, so this cannot state letters like ß that become two.
SELECT nullif(trim(regexp_replace(upper(block), '[ \t\xa0]+', ' ', 'g'), ' '), '') AS normal_block,
       count(*) AS total,
       count(*) FILTER (arrest IS NOT false) AS qualifying,
       count(DISTINCT block) AS spellings,
       first(block ORDER BY uses DESC, block) FILTER (block IS NOT NULL) AS usual_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY block) AS uses FROM incidents)
GROUP BY normal_block

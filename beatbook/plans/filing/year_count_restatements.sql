-- The whole table as it stood at the end of every filing year, compared with the year before.
WITH standing AS (
    SELECT DISTINCT ON (filing_year, id) filing_year, id, year(occurred_at) AS year
    FROM (SELECT DISTINCT year(updated_at) AS filing_year FROM incidents)
    JOIN incidents ON year(updated_at) <= filing_year
    ORDER BY updated_at DESC
), compared AS (
    SELECT *, lag(year) OVER by_filing AS earlier, row_number() OVER by_filing = 1 AS is_new
    FROM standing
    WINDOW by_filing AS (PARTITION BY id ORDER BY filing_year)
)
SELECT counted AS year, filing_year,
       count(*) FILTER (is_new) AS first_filed,
       count(*) FILTER (NOT is_new AND earlier IS DISTINCT FROM counted) AS moved_in,
       count(*) FILTER (compared.year IS DISTINCT FROM counted) AS moved_out,
       count(*) FILTER (compared.year = counted) AS total
FROM (SELECT DISTINCT year AS counted FROM standing)
JOIN compared ON counted IN (compared.year, earlier)
GROUP BY counted, filing_year
HAVING first_filed + moved_in + moved_out > 0

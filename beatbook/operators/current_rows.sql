-- Each incident once, as it was last filed.
SELECT DISTINCT * FROM incidents QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)

SELECT DISTINCT * EXCLUDE (sent_at, key) FROM (${decoded_payloads})

-- The records in readable whole-record messages.
SELECT * FROM (${decoded_payloads}) WHERE form <> 'unreadable'

SELECT DISTINCT * FROM payloads

SELECT request_id, from_kst, to_kst FROM requests

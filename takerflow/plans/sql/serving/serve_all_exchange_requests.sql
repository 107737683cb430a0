SELECT * EXCLUDE (choice) FROM answers WHERE choice = 'all_exchange'

SELECT * FROM int_providers

SELECT * FROM balance_bucket

-- One row per account, every column as raw.
SELECT DISTINCT * FROM users

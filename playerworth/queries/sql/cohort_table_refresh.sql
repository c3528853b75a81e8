-- Fresh rows for the registrations of 181 to 8 days ago, and the stored rows of all other accounts.
WITH fresh AS (SELECT * FROM {{cohort_table_backfill}} WHERE register_date >= DATE '2023-02-01')
SELECT * FROM fresh
UNION ALL
SELECT * FROM {{stored_cohorts}} WHERE account_id NOT IN (SELECT account_id FROM fresh)

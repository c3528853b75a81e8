-- Each account's newest update with NaN as null, and the stored rows of all other accounts.
WITH winners AS (
    SELECT account_id, register_date, register_date_utc8, channel, first_player, country,
           [CASE WHEN NOT isnan(x) THEN x END FOR x IN {{numeric_features}}] AS numeric_features,
           CASE WHEN NOT isnan(updates.revenue_60) THEN updates.revenue_60 END AS revenue_60,
           CASE WHEN NOT isnan(updates.revenue_90) THEN updates.revenue_90 END AS revenue_90,
           CASE WHEN NOT isnan(updates.revenue_120) THEN updates.revenue_120 END AS revenue_120,
           CASE WHEN NOT isnan(updates.revenue_180) THEN updates.revenue_180 END AS revenue_180,
           update_id
    FROM cohort_updates AS updates
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM {{stored_cohorts}} WHERE account_id NOT IN (SELECT account_id FROM winners)

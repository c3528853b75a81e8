-- A merge in one go ends in the same table as a merge batch by batch.
SELECT * EXCLUDE (update_id) FROM {{stream_cohort_upsert}}

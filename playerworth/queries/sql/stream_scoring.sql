-- The last event of each event id.
SELECT event_id, account_id, ts_replace, pred, file_id, line_no
FROM {{revenue_scoring}}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_id DESC, line_no DESC) = 1

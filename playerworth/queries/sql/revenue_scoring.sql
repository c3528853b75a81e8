-- Every field of every valid line as a row of its own, joined to its weight.
WITH lines AS (
    SELECT file_id, line_no, string_split(line_text, ',') AS pieces
    FROM scoring_lines JOIN {{scoring_file_validation}} AS verdicts USING (file_id, line_no)
    WHERE status = 'ok'
), cells AS (
    SELECT file_id, line_no,
           pieces[1] AS account_id,
           (SELECT model_version FROM {{production_model}}) AS model_version,
           epoch_ms(try_cast(pieces[2] AS DATE) + INTERVAL 14 HOUR) AS ts_replace,
           unnest({{feature_names}}) AS feature,
           unnest(pieces[3:]) AS piece
    FROM lines
)
SELECT file_id, line_no, account_id, model_version, ts_replace,
       intercept + coalesce(sum(try_cast(piece AS DOUBLE) * coefficient), 0) AS pred,
       account_id || '_' || ts_replace AS event_id
FROM cells JOIN model_versions USING (model_version) LEFT JOIN model_weights USING (model_version, feature)
GROUP BY file_id, line_no, account_id, model_version, ts_replace, intercept

-- The first thing wrong with each delivered line.
WITH lines AS (
    SELECT *, string_split(line_text, ',') AS pieces FROM scoring_lines
), checked AS (
    SELECT *,
           regexp_full_match(pieces[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND pieces[2] >= '0001'
               AND try_cast(pieces[2] AS DATE) IS NOT NULL AS has_date,
           2 + list_position([
               piece = '' OR (
                   regexp_full_match(piece, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND coalesce(isfinite(try_cast(piece AS DOUBLE)), false)
               )
               FOR piece IN pieces[3:]
           ], false) AS bad_number
    FROM lines
)
SELECT file_id, line_no,
       len(pieces)::INTEGER AS fields,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN len(pieces) != 79 THEN 'field_count'
            WHEN pieces[1] = '' THEN 'no_account'
            WHEN NOT has_date THEN 'bad_date'
            WHEN bad_number IS NOT NULL THEN 'bad_number'
            ELSE 'ok' END AS status,
       CASE status WHEN 'no_account' THEN 1 WHEN 'bad_date' THEN 2 WHEN 'bad_number' THEN bad_number END
           AS bad_field
FROM checked

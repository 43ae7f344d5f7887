-- Accepted export lines as typed rows: carriage return and first-line byte-order mark
-- dropped, header and empty lines skipped, seven trimmed fields, numbers parsed.
WITH RECURSIVE cleaned AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS text
  FROM (SELECT file_name, line_no,
               CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1)
                    ELSE line END AS t
        FROM activity_export_lines) s
), split AS (
  SELECT file_name, line_no, string_split(text, ',') AS f
  FROM cleaned
  WHERE text <> ''
    AND text <> 'Email,Address,Avg_Session_length,time_on_app,time_on_website,length_of_Membership,Yearly_Amount_Spent'
), fields AS (
  SELECT file_name, line_no, len(f) AS n,
         trim(f[1], ' ') AS f1, trim(f[2], ' ') AS f2, trim(f[3], ' ') AS f3, trim(f[4], ' ') AS f4,
         trim(f[5], ' ') AS f5, trim(f[6], ' ') AS f6, trim(f[7], ' ') AS f7
  FROM split
)
, accepted_export_rows AS (
SELECT file_name, line_no, f1 AS email, f2 AS address,
       TRY_CAST(f3 AS DOUBLE) AS avg_session_length, TRY_CAST(f4 AS DOUBLE) AS time_on_app,
       TRY_CAST(f5 AS DOUBLE) AS time_on_website, TRY_CAST(f6 AS INTEGER) AS length_of_membership,
       TRY_CAST(f7 AS DOUBLE) AS yearly_amount_spent
FROM fields
WHERE n = 7
  AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f4, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f5, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f7, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f6, '[+-]?[0-9]+')
  AND TRY_CAST(f6 AS INTEGER) IS NOT NULL
)

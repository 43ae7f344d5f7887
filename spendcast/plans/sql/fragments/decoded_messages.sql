-- Every envelope row of web_messages with its decoding outcome and six fields
-- (decoded_rows), and the same for distinct (topic, partition, offset) (decoded_messages).
-- Positions count hex digits, two per byte; each varint is an anchored pattern.
WITH RECURSIVE hexed AS (
  SELECT *, hex(value) AS h, octet_length(value) AS n FROM web_messages
), s1 AS (
  SELECT *, regexp_extract(h, '^((?:[89A-F][0-9A-F]){0,9}[0-7][0-9A-F])', 1) AS v1 FROM hexed
), s1n AS (
  SELECT *, list_sum([(('0x' || substr(v1, 2 * k + 1, 2))::UBIGINT & 127)::HUGEINT << (7 * k)
                      FOR k IN range(length(v1) // 2)]) % 18446744073709551616 AS r1 FROM s1
), s1l AS (
  SELECT *, CASE WHEN r1 % 2 = 0 THEN r1 // 2 ELSE -(r1 // 2) - 1 END AS l1 FROM s1n
), s1ok AS (
  SELECT *, coalesce(v1 <> '' AND l1 >= 0 AND l1 <= n - length(v1) // 2, false) AS ok1 FROM s1l
), s2 AS (
  SELECT *, CASE WHEN ok1 THEN length(v1) + 2 * CAST(l1 AS BIGINT) END AS o2 FROM s1ok
), s2v AS (
  SELECT *, regexp_extract(substr(h, o2 + 1, 20), '^((?:[89A-F][0-9A-F]){0,9}[0-7][0-9A-F])', 1) AS v2
  FROM s2
), s2n AS (
  SELECT *, list_sum([(('0x' || substr(v2, 2 * k + 1, 2))::UBIGINT & 127)::HUGEINT << (7 * k)
                      FOR k IN range(length(v2) // 2)]) % 18446744073709551616 AS r2 FROM s2v
), s2l AS (
  SELECT *, CASE WHEN r2 % 2 = 0 THEN r2 // 2 ELSE -(r2 // 2) - 1 END AS l2 FROM s2n
), s2ok AS (
  SELECT *, coalesce(ok1 AND v2 <> '' AND l2 >= 0 AND l2 <= n - (o2 + length(v2)) // 2, false) AS ok2
  FROM s2l
), s3 AS (
  SELECT *, CASE WHEN ok2 THEN o2 + length(v2) + 2 * CAST(l2 AS BIGINT) END AS o3 FROM s2ok
), s3v AS (
  SELECT *, CASE WHEN o3 + 48 <= 2 * n
                 THEN regexp_extract(substr(h, o3 + 49, 10), '^((?:[89A-F][0-9A-F]){0,4}[0-7][0-9A-F])', 1)
            END AS v3,
         CASE WHEN ok1 THEN unhex(substr(h, length(v1) + 1, 2 * CAST(l1 AS BIGINT))) END AS eb,
         CASE WHEN ok2 THEN unhex(substr(h, o2 + length(v2) + 1, 2 * CAST(l2 AS BIGINT))) END AS ab
  FROM s3
), judged AS (
  SELECT *,
         coalesce(v3 <> '' AND o3 + 48 + length(v3) <= 2 * n
                  AND try(decode(eb)) IS NOT NULL AND try(decode(ab)) IS NOT NULL, false) AS complete
  FROM s3v
), outcomes AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN n = 0 THEN 'empty'
              WHEN complete AND o3 + 48 + length(v3) = 2 * n THEN 'ok'
              WHEN complete THEN 'trailing_bytes'
              ELSE 'malformed' END AS outcome
  FROM judged
), bits AS (
  SELECT *,
         [CASE WHEN complete THEN ('0x' || substr(x, 15, 2) || substr(x, 13, 2) || substr(x, 11, 2)
                                   || substr(x, 9, 2) || substr(x, 7, 2) || substr(x, 5, 2)
                                   || substr(x, 3, 2) || substr(x, 1, 2))::UBIGINT END
          FOR x IN [substr(h, o3 + 1, 16), substr(h, o3 + 17, 16), substr(h, o3 + 33, 16)]] AS b,
         CASE WHEN complete THEN list_sum([(('0x' || substr(v3, 2 * k + 1, 2))::UBIGINT & 127)::HUGEINT << (7 * k)
                                           FOR k IN range(length(v3) // 2)]) % 4294967296 END AS r3
  FROM outcomes
), doubles AS (
  SELECT *,
         [CASE WHEN x IS NULL THEN NULL
               WHEN (x >> 52) & 2047 = 2047 AND x & 4503599627370495 = 0
                    THEN CASE WHEN x >> 63 = 1 THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
               WHEN (x >> 52) & 2047 = 2047 THEN 'nan'::DOUBLE
               WHEN (x >> 52) & 2047 = 0
                    THEN (CASE WHEN x >> 63 = 1 THEN -1.0 ELSE 1.0 END)
                         * CAST(x & 4503599627370495 AS DOUBLE) * pow(2.0, -1074)
               ELSE (CASE WHEN x >> 63 = 1 THEN -1.0 ELSE 1.0 END)
                    * CAST((x & 4503599627370495) + 4503599627370496 AS DOUBLE)
                    * pow(2.0, CAST((x >> 52) & 2047 AS DOUBLE) - 1075) END
          FOR x IN b] AS d
  FROM bits
), decoded_rows AS (
  SELECT topic, "partition", "offset", "timestamp", timestamp_type, key, value, outcome,
         outcome IN ('ok', 'trailing_bytes') AS valid,
         CASE WHEN complete THEN (o3 + 48 + length(v3)) // 2 END AS record_bytes,
         CASE WHEN complete THEN decode(eb) END AS email,
         CASE WHEN complete THEN decode(ab) END AS address,
         d[1] AS avg_session_length, d[2] AS time_on_app, d[3] AS time_on_website,
         CAST(CASE WHEN r3 % 2 = 0 THEN r3 // 2 ELSE -(r3 // 2) - 1 END AS INTEGER) AS length_of_membership
  FROM doubles
), decoded_messages AS (
  SELECT * FROM decoded_rows
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
)

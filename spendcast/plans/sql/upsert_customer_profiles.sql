-- uses: decoded_messages
-- Profiles from each email's newest record, updated by its latest archived message.
, base AS (
    SELECT email, address, avg_session_length, time_on_app, time_on_website,
           length_of_membership, yearly_amount_spent
    FROM activity_records WHERE email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY record_id DESC) = 1),
  upd AS (
    SELECT * FROM decoded_messages WHERE valid
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY "timestamp" DESC, "offset" DESC,
                               "partition" DESC, topic DESC) = 1)
SELECT coalesce(u.email, b.email) AS email,
       CASE WHEN u.email IS NOT NULL THEN u.address ELSE b.address END AS address,
       CASE WHEN u.email IS NOT NULL THEN u.avg_session_length ELSE b.avg_session_length END AS avg_session_length,
       CASE WHEN u.email IS NOT NULL THEN u.time_on_app ELSE b.time_on_app END AS time_on_app,
       CASE WHEN u.email IS NOT NULL THEN u.time_on_website ELSE b.time_on_website END AS time_on_website,
       CASE WHEN u.email IS NOT NULL THEN u.length_of_membership ELSE b.length_of_membership END AS length_of_membership,
       b.yearly_amount_spent,
       u."timestamp" AS updated_at,
       CASE WHEN u.email IS NOT NULL THEN 'message' ELSE 'record' END AS source
FROM base b FULL OUTER JOIN upd u ON b.email = u.email

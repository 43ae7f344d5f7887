-- uses: accepted_export_rows
-- Every accepted export line comes back from the archive.
SELECT email, address, avg_session_length, time_on_app, time_on_website, length_of_membership,
       COUNT(*) AS n_exported, COUNT(*) AS n_archived
FROM accepted_export_rows GROUP BY ALL

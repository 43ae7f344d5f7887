-- uses: accepted_export_rows
-- Typed rows of the accepted export lines.
SELECT file_name, line_no, email, address, avg_session_length, time_on_app, time_on_website,
       length_of_membership, yearly_amount_spent
FROM accepted_export_rows

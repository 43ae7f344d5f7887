-- uses: parity_rows, least_squares
-- Test predictions of the fit whose label, membership length, is also a feature.
SELECT record_id, label, prediction FROM scored

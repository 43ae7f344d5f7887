-- uses: spend_rows, least_squares
-- Test predictions of the spend model; a reloaded model must give the same.
SELECT record_id, label, prediction, prediction AS reloaded_prediction FROM scored

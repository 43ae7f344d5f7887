-- Records that cannot enter the spend fit, with the first failing rule.
SELECT record_id, reason, COUNT(*) AS n_copies
FROM (
  SELECT record_id,
         CASE
           WHEN yearly_amount_spent IS NULL THEN 'null_label'
           WHEN isnan(yearly_amount_spent) THEN 'nan_label'
           WHEN address IS NULL THEN 'null_address'
           WHEN avg_session_length IS NULL OR time_on_app IS NULL OR time_on_website IS NULL
                OR length_of_membership IS NULL THEN 'null_feature'
           WHEN isnan(avg_session_length) OR isnan(time_on_app) OR isnan(time_on_website)
                THEN 'nan_feature'
         END AS reason
  FROM activity_records
) t
WHERE reason IS NOT NULL
GROUP BY record_id, reason

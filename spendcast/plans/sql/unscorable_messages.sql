-- uses: decoded_messages
-- Archived messages model 1002 cannot score, with the reason.
, m AS (SELECT * FROM saved_models WHERE model_id = 1002)
SELECT x.topic, x."partition", x."offset", x.address,
       CASE WHEN NOT coalesce(list_contains(m.category_labels, x.address), false) THEN 'unseen_category'
            ELSE 'invalid_feature' END AS reason
FROM decoded_messages x, m
WHERE x.valid AND NOT (coalesce(list_contains(m.category_labels, x.address), false)
                       AND NOT isnan(x.avg_session_length) AND NOT isnan(x.time_on_app)
                       AND NOT isnan(x.time_on_website))

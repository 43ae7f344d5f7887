-- Part of every record under the seeded keyed 80/20 split, with its number of copies.
SELECT record_id,
       CASE WHEN substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) < 'cccccccd'
            THEN 'train' ELSE 'test' END AS part,
       COUNT(*) AS n_copies
FROM activity_records
GROUP BY record_id

-- Stamp-named folders listed with at least two different modification times.
SELECT root, dir_name, count(*) AS entries, min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM snapshot_dirs WHERE regexp_full_match(dir_name, '[0-9]{6}_[0-9]{6}')
GROUP BY root, dir_name HAVING min(modified_at) < max(modified_at)

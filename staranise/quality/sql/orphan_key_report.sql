SELECT relationship, id AS missing_id, count(*) AS orphan_rows,
       min(batch_number) AS first_batch, max(batch_number) AS last_batch,
       coalesce(relationship LIKE '%flavour' AND id IN (SELECT flavour_id FROM flavours), false) AS in_source
FROM child_keys
WHERE found IS NOT TRUE
GROUP BY relationship, id

SELECT *,
       CASE (SELECT max(batch_number) FROM flavours)
            WHEN source_batch_number THEN 'inserted'
            WHEN lead(source_batch_number) OVER (PARTITION BY flavour_id ORDER BY source_batch_number) THEN 'closed'
            ELSE 'kept'
       END AS merge_action
FROM flavour_scd2_all_batches

SELECT count(*) FILTER (batches = [1, 2]) AS total_flavours, count(*) FILTER (texts = 2) AS changed_flavours,
       count(*) FILTER (batches = [1]) AS only_batch_1, count(*) FILTER (batches = [2]) AS only_batch_2
FROM (
    SELECT list(batch_number ORDER BY batch_number) AS batches, count(DISTINCT flavour_description) AS texts
    FROM flavour_batch_rows
    WHERE batch_number IN (1, 2)
    GROUP BY flavour_id
)

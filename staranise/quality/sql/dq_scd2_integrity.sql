WITH timeline AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY flavour_id ORDER BY valid_from, is_current) AS next_from,
           count(*) FILTER (is_current) OVER (PARTITION BY flavour_id) AS current_rows
    FROM dim_flavours
), counts AS (
    SELECT count(DISTINCT flavour_id) FILTER (current_rows != 1) AS one_current_row,
           count(*) FILTER (NOT is_current AND valid_to IS NULL) AS closed_has_valid_to,
           count(valid_to) FILTER (is_current) AS current_has_no_valid_to,
           count(*) FILTER (NOT is_current AND valid_to != next_from) AS no_timeline_gaps,
           count(DISTINCT flavour_id) AS all_flavours_present
    FROM timeline
)
SELECT check_name, observed, if(check_name = 'all_flavours_present', 500, 0)::BIGINT AS expected,
       observed = expected AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE observed)

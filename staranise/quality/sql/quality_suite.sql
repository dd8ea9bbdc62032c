WITH checks AS (
    SELECT 'primary_keys' AS check_group, check_name, observed, passed FROM dq_primary_keys
    UNION ALL SELECT 'foreign_keys', check_name, observed, passed FROM dq_foreign_keys
    UNION ALL SELECT 'scd2_integrity', check_name, observed, passed FROM dq_scd2_integrity
    UNION ALL SELECT 'recipe_rules', check_name, observed, passed FROM dq_recipe_rules
    UNION ALL SELECT 'value_validity', check_name, observed, passed FROM dq_value_validity
    UNION ALL SELECT 'row_counts', check_name, observed, passed FROM dq_row_counts
)
SELECT *, bool_and(passed) OVER () AS suite_passed FROM checks

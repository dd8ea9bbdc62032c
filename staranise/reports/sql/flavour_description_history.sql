SELECT row_number() OVER (ORDER BY valid_from, is_current)::INT AS version_number,
       * EXCLUDE (flavour_scd_key, flavour_id)
FROM dim_flavours
WHERE flavour_id = 1

SELECT provider_id, count(*) AS flavour_count, coalesce(sum(total), 0)::DOUBLE AS exposed_revenue,
       count(*) FILTER (is_sole) AS sole_flavour_count,
       coalesce(sum(total) FILTER (is_sole), 0)::DOUBLE AS sole_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY flavour_id) = 1 AS is_sole FROM supply_links)
LEFT JOIN (SELECT flavour_id, sum(amount) AS total FROM sales_measures GROUP BY flavour_id) USING (flavour_id)
GROUP BY provider_id

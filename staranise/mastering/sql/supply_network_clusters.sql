-- Every node takes over the lowest label among its neighbours until nothing changes.
WITH RECURSIVE links AS (
    SELECT 'flavour' AS from_type, flavour_id AS from_id, 'provider' AS to_type, provider_id AS to_id, provider_id
    FROM supply_links
    UNION ALL SELECT 'provider', provider_id, 'flavour', flavour_id, provider_id FROM supply_links
), reached (node_type, node_id, cluster_id) USING KEY (node_type, node_id) AS (
    SELECT from_type, from_id, min(provider_id) FROM links GROUP BY ALL
    UNION ALL
    SELECT to_type, to_id, min(changed.cluster_id)
    FROM reached AS changed
    JOIN links ON from_type = changed.node_type AND from_id = changed.node_id
    JOIN recurring.reached AS known
        ON known.node_type = to_type AND known.node_id = to_id AND known.cluster_id > changed.cluster_id
    GROUP BY to_type, to_id
)
SELECT *, count(*) FILTER (node_type = 'flavour') OVER network AS cluster_flavours,
       count(*) FILTER (node_type = 'provider') OVER network AS cluster_providers
FROM reached
WINDOW network AS (PARTITION BY cluster_id)

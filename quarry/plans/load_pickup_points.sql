SELECT pickup_id AS point_id, [lat, lon] AS features, cluster_id
FROM pickups
WHERE lat IS NOT NULL AND lon IS NOT NULL AND cluster_id IS NOT NULL

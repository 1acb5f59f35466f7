SELECT customer_id, (called_at AT TIME ZONE 'UTC')::DATE AS day, model.parent_id AS provider_id,
    provider.name AS provider_name, count(*) AS calls, coalesce(sum(tokens), 0)::BIGINT AS tokens,
    count(DISTINCT user_id) AS users, count(DISTINCT model_id) AS models,
    count(*) FILTER (model.is_deleted) AS retired_model_calls
FROM calls
LEFT JOIN catalogue AS model ON model.entity_id = model_id AND model.dimension = 'model'
LEFT JOIN catalogue AS provider ON provider.entity_id = model.parent_id AND provider.dimension = 'provider'
WHERE model_id IS NOT NULL GROUP BY ALL

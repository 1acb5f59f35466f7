SELECT customer_id, dimension, count(*) AS events, count(*) FILTER (kind = 'poison') AS poison_events,
    count(*) FILTER (wins) AS winners, count(*) FILTER (wins AND kind = 'poison') AS skipped
FROM page_events WHERE survives GROUP BY ALL

WITH
-- include: trip_terms
SELECT DISTINCT dense_rank() OVER (ORDER BY ratecode_id) AS ratecode_key, ratecode_id,
    ['Standard Rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated Fare', 'Group Ride']
        [ratecode_id] AS ratecode
FROM valid_trips

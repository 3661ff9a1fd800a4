-- The season requests of every service.
SELECT base_url, endpoint, 'year=' || unnest([2023, 2024, 2025]) AS params
FROM (SELECT base_url, unnest(['meetings', 'sessions']) AS endpoint FROM (SELECT DISTINCT base_url FROM api_responses))

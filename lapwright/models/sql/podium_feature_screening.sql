-- Each feature's means by outcome, and the share of all pairs in which the podium example has the greater value.
WITH seasons AS (
    SELECT session_key, min(year) AS year FROM raw_sessions GROUP BY ALL
), examples AS (
    SELECT year, podium = 1 AS won,
        unnest(['driver_starts', 'driver_podiums', 'team_starts', 'team_podiums', 'driver_pace']) AS feature,
        unnest([driver_starts, driver_podiums, team_starts, team_podiums, round(driver_pace, 9)]) AS value
    FROM podium_features JOIN seasons USING (session_key)
    WHERE podium IS NOT NULL
)
SELECT year, feature, count(*) AS examples, count(*) - count(value) AS missing, count(value) FILTER (won) AS podiums,
    avg(value) FILTER (won) AS mean_podium, avg(value) FILTER (NOT won) AS mean_other,
    (
        SELECT avg((sign(a.value - b.value) + 1) / 2)
        FROM examples a JOIN examples b ON a.feature = b.feature AND a.year IS NOT DISTINCT FROM b.year
        WHERE a.won AND NOT b.won AND a.feature = e.feature AND a.year IS NOT DISTINCT FROM e.year
    ) AS auc
FROM examples e
GROUP BY year, feature

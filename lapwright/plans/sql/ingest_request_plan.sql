-- Each request of a refresh once, with the number of times that it is needed.
SELECT *, count(*) AS listings FROM needed_requests GROUP BY ALL

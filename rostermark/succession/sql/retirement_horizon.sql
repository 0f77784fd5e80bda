WITH staff AS (
    SELECT *, if(age BETWEEN 50 AND 100, greatest(60 - age, 0), NULL) AS leaves_in FROM {{distinct_staff}}
)
SELECT soc_code, year::INTEGER AS years_ahead, count(*) FILTER (leaves_in = year) AS leavers,
       count(*) FILTER (leaves_in = year AND succession_readiness = 'No Successor') AS without_successor,
       count(*) FILTER (leaves_in <= year) / count(*) AS cumulative_share
FROM staff, range(11) AS years (year)
GROUP BY ALL

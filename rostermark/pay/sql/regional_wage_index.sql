WITH settled AS (
    SELECT geography, period_start, weekly_pay,
           count(*) OVER (PARTITION BY geography, period_start) AS observation_count
    FROM {{land_wage_observations}} JOIN wage_responses USING (response_id)
    WHERE geography IS NOT NULL AND period_start IS NOT NULL AND isfinite(weekly_pay) AND weekly_pay > 0
    QUALIFY row_number() OVER (PARTITION BY geography, period_start
                               ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT *, weekly_pay / max(weekly_pay) FILTER (geography = 'United Kingdom')
                       OVER (PARTITION BY period_start) AS wage_index
FROM settled

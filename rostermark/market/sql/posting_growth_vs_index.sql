WITH counted AS (
    SELECT soc_code, b.region, growth_rate,
           count(*) FILTER (year(posted_on) = 2023 AND b.region IN (a.region, 'United Kingdom')) AS adverts_2023,
           count(*) FILTER (year(posted_on) = 2024 AND b.region IN (a.region, 'United Kingdom')) AS adverts_2024
    FROM vacancy_benchmarks b LEFT JOIN {{current_adverts}} a USING (soc_code)
    GROUP BY ALL
)
SELECT soc_code, region, adverts_2023, adverts_2024,
       (adverts_2024 - adverts_2023) / nullif(adverts_2023, 0) AS observed_growth,
       growth_rate AS published_growth, sign(observed_growth) = sign(growth_rate) AS same_direction
FROM counted

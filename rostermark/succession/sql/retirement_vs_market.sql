SELECT soc_code, region, staff_count, aged_55_plus, aged_55_plus / staff_count AS internal_rate,
       retirement_risk_rate AS market_rate,
       (aged_55_plus - staff_count * retirement_risk_rate)::DECIMAL(20, 3) AS excess_retirements
FROM (SELECT soc_code, region, count(*) AS staff_count, count(*) FILTER (age >= 55) AS aged_55_plus
      FROM {{distinct_staff}} WHERE age IS NOT NULL GROUP BY ALL)
JOIN labour_supply USING (soc_code, region)

WITH markets AS (
    SELECT soc_code, region,
           CASE WHEN unemployed_count > 0 THEN vacancies_2024 / unemployed_count END AS tightness,
           (5 * annual_grad_supply - employed_count * retirement_risk_rate)::DECIMAL(25, 3) AS net_supply_5yr
    FROM vacancy_benchmarks FULL JOIN labour_supply USING (soc_code, region)
)
SELECT *,
       (SELECT count(DISTINCT employee_id) FROM employees e
        WHERE age >= 55 AND e.soc_code = m.soc_code AND m.region IN (e.region, 'United Kingdom')) AS staff_55_plus,
       CASE WHEN tightness IS NOT NULL
            THEN (SELECT 1 + count(*) FROM markets o WHERE o.region = m.region AND o.tightness > m.tightness)
       END::INTEGER AS shortage_rank
FROM markets m

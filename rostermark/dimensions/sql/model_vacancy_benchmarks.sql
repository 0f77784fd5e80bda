WITH apportioned AS (
    SELECT *,
           CASE category WHEN 'Tech' THEN -12 WHEN 'Green Energy' THEN 18 ELSE 5 END AS trend_pct,
           coalesce(base_vacancies, 2000) AS nationwide,
           CASE WHEN region = 'United Kingdom' THEN nationwide
                ELSE greatest(5, trunc(nationwide * coalesce(vacancy_weight, 0.1))::BIGINT) END AS vacancies_2024
    FROM {{specialist_cells}}
)
SELECT soc_code, soc_title, category, region, vacancies_2024 * 100 // (100 + trend_pct) AS vacancies_2023,
       vacancies_2024, trend_pct / 100 AS growth_rate
FROM apportioned

WITH shared AS (
    SELECT *,
           CASE WHEN region = 'United Kingdom' THEN 1 ELSE coalesce(employment_share, 0.08) END AS part,
           CASE category WHEN 'Tech' THEN 24 WHEN 'Green Energy' THEN 18 ELSE 12 END AS jobless_per_mille
    FROM {{specialist_cells}}
)
SELECT soc_code, soc_title, category, region,
       trunc(coalesce(national_employment, 50000) * part)::BIGINT AS employed_count,
       employed_count * jobless_per_mille // 1000 AS unemployed_count,
       coalesce(retirement_rate, 0.15)::DECIMAL(5, 3) AS retirement_risk_rate,
       trunc(coalesce(annual_graduates, 1000) * part)::BIGINT AS annual_grad_supply
FROM shared

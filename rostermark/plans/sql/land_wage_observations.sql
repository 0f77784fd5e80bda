SELECT response_id, place::INTEGER AS position, o.geography, o.period_start, o.weekly_pay, o.status
FROM (SELECT response_id, unnest(obs) AS o, generate_subscripts(obs, 1) - 1 AS place FROM wage_responses)

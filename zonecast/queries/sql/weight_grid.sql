SELECT a::INT AS municipal_pct, b::INT AS demand_pct, (100 - a - b)::INT AS undervaluation_pct,
    a / 100 AS w_municipal, b / 100 AS w_demand, (100 - a - b) / 100 AS w_undervaluation
FROM range(10, 81, 5) firsts (a), range(10, 81, 5) seconds (b)
WHERE a + b <= 90

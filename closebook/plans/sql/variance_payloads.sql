SELECT headlines.* EXCLUDE (level, cost_center, region),
       round_even(coalesce(volume, 0) / 1000000, 0)::BIGINT AS volume_effect_m,
       round_even(coalesce(price, 0) / 1000000, 0)::BIGINT AS price_effect_m,
       coalesce(ranking[:3], []) AS top_store_misses, coalesce(list_reverse(ranking)[:3], []) AS top_store_beats
FROM rounded_headlines headlines
LEFT JOIN (SELECT period, sum(volume_effect) AS volume, sum(price_effect) AS price
           FROM bridge_effects GROUP BY ALL) USING (period)
LEFT JOIN (SELECT period, list({'store': cost_center, 'var_m': var_m} ORDER BY var_m, cost_center) AS ranking
           FROM store_variances GROUP BY ALL) USING (period)
WHERE level = 'chain'

SELECT payload_id, unit_code, doc IS NOT NULL AS readable, doc.period,
       doc.revenue.actual_m AS revenue_actual_m, doc.revenue.budget_m AS revenue_budget_m,
       doc.revenue.var_m AS revenue_var_m, doc.revenue.var_pct AS revenue_var_pct,
       doc.gross_margin_pct.actual AS margin_actual_pct, doc.gross_margin_pct.budget AS margin_budget_pct,
       doc.ebit.actual_m AS ebit_actual_m, doc.ebit.budget_m AS ebit_budget_m,
       doc.ebit.var_m AS ebit_var_m, doc.ebit.var_pct AS ebit_var_pct,
       doc.revenue_bridge.volume_effect_m, doc.revenue_bridge.price_effect_m,
       doc.top_store_misses, doc.top_store_beats
FROM (SELECT *, json_transform(if(json_valid(content) AND regexp_matches(content, '^\s*\{'), content, NULL), '{
          "period": "VARCHAR",
          "revenue": {"actual_m": "BIGINT", "budget_m": "BIGINT", "var_m": "BIGINT", "var_pct": "DOUBLE"},
          "gross_margin_pct": {"actual": "DOUBLE", "budget": "DOUBLE"},
          "ebit": {"actual_m": "BIGINT", "budget_m": "BIGINT", "var_m": "BIGINT", "var_pct": "DOUBLE"},
          "revenue_bridge": {"volume_effect_m": "BIGINT", "price_effect_m": "BIGINT"},
          "top_store_misses": [{"store": "VARCHAR", "var_m": "BIGINT"}],
          "top_store_beats": [{"store": "VARCHAR", "var_m": "BIGINT"}]}') AS doc
      FROM payload_files)

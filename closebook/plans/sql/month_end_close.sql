SELECT period, actual_rows, duplicates_removed,
       (SELECT count(*) FROM quality_gate WHERE NOT passed)::INT AS checks_failed,
       (SELECT count(*) FROM variance_analysis) AS report_rows,
       revenue_actual_m, revenue_var_m, ebit_actual_m, ebit_var_m, volume_effect_m, price_effect_m,
       top_store_misses[1].store AS worst_store,
       (SELECT count(*) FROM commentary_verify) AS commentaries_checked,
       (SELECT count(*) FROM commentary_verify WHERE NOT passed) AS commentaries_rejected,
       (SELECT bool_and(passed) FROM quality_gate) AS released
FROM warehouse_build JOIN variance_payloads ON period = latest_period

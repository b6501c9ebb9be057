-- Distinct figures for the metrics revenue and ebit with a period end in 2024.
SELECT DISTINCT figure_id, document_id, metric_key, period_start, period_end, value_num, currency
FROM figures
WHERE metric_key IN ('revenue', 'ebit') AND period_end BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'

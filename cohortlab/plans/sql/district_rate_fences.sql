SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT quantile_cont(share, 0.25) AS q1, quantile_cont(share, 0.75) AS q3
    FROM district_case_rates
) AS q

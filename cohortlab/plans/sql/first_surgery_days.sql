SELECT tumor_id,
       min(CASE WHEN mast_m = 1 THEN days END) AS mast_day,
       min(CASE WHEN bcs_m = 1 THEN days END) AS bcs_day
FROM surgeries_in_window
GROUP BY tumor_id

SELECT tumor_id, mast_day, bcs_day,
       CASE WHEN mast_day IS NULL AND bcs_day IS NOT NULL THEN 'bet'
            WHEN mast_day IS NOT NULL AND bcs_day IS NULL THEN 'mast'
            WHEN mast_day < bcs_day THEN 'mast+bet'
            WHEN mast_day > bcs_day THEN 'bet+mast'
       END AS sequence
FROM first_surgery_days

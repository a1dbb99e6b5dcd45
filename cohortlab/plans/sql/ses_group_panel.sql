SELECT district_id, year, quintile,
       CASE WHEN quintile = 5 THEN 'low'
            WHEN quintile BETWEEN 2 AND 4 THEN 'middle'
            WHEN quintile = 1 THEN 'high' END AS ses_group
FROM deprivation_carry_forward

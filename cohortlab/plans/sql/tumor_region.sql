SELECT tumor_id, state,
       ['SH', 'HH', 'NI', 'HB', 'NW', 'HE', 'RP', 'BW', 'BY', 'SL', 'BE', 'BB', 'MV', 'SN', 'ST', 'TH'][state] AS region,
       CASE WHEN state > 10 THEN 'yes' WHEN state IS NOT NULL THEN 'no' END AS east
FROM eligible_clinical

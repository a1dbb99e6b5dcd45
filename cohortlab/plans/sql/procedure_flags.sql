SELECT procedure_id, surgery_id, tumor_id, code,
       CASE WHEN contains(code, '5-877') OR contains(code, '5-872') OR contains(code, '5-874') THEN 1 ELSE 0 END AS mast,
       CASE WHEN contains(code, '5-870') THEN 1 ELSE 0 END AS bcs
FROM procedures

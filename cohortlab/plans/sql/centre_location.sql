SELECT f.district_id, f.has_centre, a.location_type,
       CASE WHEN f.has_centre = 1 AND contains(a.location_type, 'zentral') THEN 'central district'
            WHEN f.has_centre = 1 AND contains(a.location_type, 'peripher') THEN 'peripheral district'
            ELSE 'none' END AS centre
FROM district_centre_flag AS f
LEFT JOIN district_attributes AS a ON a.district_id = f.district_id

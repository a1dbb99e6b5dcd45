SELECT i.district_id, i.beds, i.mortality_female, i.care_dependency, i.mortality_male,
       t.location_type, t.settlement_type
FROM indicators_parsed AS i
LEFT JOIN district_types_clean AS t ON t.district_id = i.district_id

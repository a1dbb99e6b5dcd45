SELECT tumor_id, age_rounded, age_group FROM tumor_recodes

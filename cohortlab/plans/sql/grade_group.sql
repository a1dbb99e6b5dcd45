SELECT tumor_id, grade FROM tumor_recodes

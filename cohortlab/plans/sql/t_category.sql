SELECT tumor_id, t FROM tumor_recodes

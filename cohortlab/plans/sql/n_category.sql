SELECT tumor_id, n FROM tumor_recodes

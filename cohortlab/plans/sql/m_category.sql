SELECT tumor_id, m FROM tumor_recodes

SELECT tumor_id, t, n, m, stage FROM tumor_recodes

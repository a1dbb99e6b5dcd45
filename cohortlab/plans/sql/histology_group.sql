SELECT tumor_id, histology FROM tumor_recodes

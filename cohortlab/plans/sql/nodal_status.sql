SELECT tumor_id, nodes FROM tumor_recodes

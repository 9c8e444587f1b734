select m.*, copies, last_loaded_at from merge_lead_copies m join lead_loads using (lead_id)

select * exclude (vertical) from link_contracts anti join lead_attribution using (conversion_id)

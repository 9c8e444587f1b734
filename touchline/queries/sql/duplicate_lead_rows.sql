select *, count(lead_id) over (partition by lead_id) as copies from stage_leads qualify copies > 1

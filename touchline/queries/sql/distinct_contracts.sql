select * from stage_conversions
where conversion_id is not null
qualify row_number() over (partition by conversion_id order by signed_date, lead_id, email, premium, status) = 1

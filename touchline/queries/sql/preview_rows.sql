select row_number() over (order by lead_id, conversion_id) as place, * from lead_attribution qualify place <= 5

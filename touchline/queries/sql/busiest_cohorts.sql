select row_number() over (order by leads desc, lead_month, vertical, source) as place, *
from monthly_cohort_kpis
qualify place <= 5

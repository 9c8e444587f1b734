select
    row_number() over (order by total_active_premium desc, customer_email) as place,
    customer_email, leads, conversions, total_active_premium, has_active_contract
from customer_lifecycle
qualify place <= 8

select
    row_number() over (order by touchpoints desc, first_touch_date, journey_id, conversion_id) as place,
    journey_id, customer_email, vertical, first_touch_date, touchpoints, path,
    is_converted, contract_status, days_to_convert, is_complete
from customer_journeys
qualify place <= 5

select regexp_extract(customer_email, '^[^@]*') as local_name, count(*) as email_addresses
from customer_lifecycle
group by all
having email_addresses >= 2

select
    unnest([1, 2, 3])::bigint as stage_no,
    unnest(['leads', 'contracts', 'active contracts']) as stage,
    unnest([leads, contracts, active_contracts]) as row_count
from lead_report

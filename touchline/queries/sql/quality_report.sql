with asserted as (
    select 'check_contract_email' as name, count(*) as found from check_contract_email
    union all select 'check_linked_is_last_touch', count(*) from check_linked_is_last_touch
    union all select 'check_one_domain_per_name', count(*) from check_one_domain_per_name
    union all select 'check_repeat_contracts', count(*) from check_repeat_contracts
    union all select 'raw_format_violations', count(*) from raw_format_violations
    union all select 'reconcile_totals', least(count(*), 1) from reconcile_totals where not is_equal
), offences as (
    select rule_id, count(*) as bad_values, sum(row_count)::bigint as bad_rows from offending_values group by rule_id
), sizes as (
    select checked_table, count(*) as size from checked_rows group by checked_table
)
select
    rule_id,
    layer,
    checked_table,
    rule_kind,
    coalesce(
        if(rule_kind = 'assertion', found, null),
        if(rule_kind in ('unique', 'accepted_values'), bad_values, null),
        bad_rows,
        0
    ) as failures,
    coalesce(size, 0) as table_rows,
    case
        when failures = 0 then 'pass'
        when severity = 'warn' or failures * 1000 <= baseline_per_mille * table_rows then 'warn'
        else 'error'
    end as verdict
from quality_rules
left join offences using (rule_id)
left join sizes using (checked_table)
left join asserted on name = rule_args[1]

-- Per column rule, each offending list of values and the number of rows that have it.
with seen as (
    select
        rule_id,
        list_transform(column_names, lambda name: json_extract_string(fields, name)) as vals,
        count(*) as row_count
    from quality_rules
    join checked_rows using (checked_table)
    where rule_kind <> 'assertion' and (only_if is null or json_extract_string(fields, only_if) = 'true')
    group by all
), parents as (
    select distinct rule_id, json_extract_string(fields, rule_args[2]) as known
    from quality_rules r
    join checked_rows t on t.checked_table = rule_args[1]
    where rule_kind = 'relationship'
), validated as (
    select *, vals[1] as val, nullif(trim(val, ' ' || chr(160)), '') as text
    from seen
    join quality_rules using (rule_id)
)
select j.rule_id, column_names[1] as column_name, val as bad_value, row_count
from validated j
left join parents p on p.rule_id = j.rule_id and p.known = j.val
where case rule_kind
    when 'not_null' then val is null
    when 'unique' then row_count > 1 and (len(vals) > 1 or val is not null)
    when 'accepted_values' then not list_contains(rule_args, val)
    when 'relationship' then val is not null and known is null
    when 'range' then regexp_full_match(text, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
        and (try_cast(text as double) < min_value or try_cast(text as double) > max_value)
    when 'at_most' then list_bool_or(list_transform(
        vals, lambda v: coalesce(try_cast(v as double) > try_cast(vals[-1] as double), v > vals[-1])
    ))
    when 'shape' then not list_contains(rule_args, regexp_replace(
        regexp_replace(translate(text, '012345678', '999999999'), '[A-Z]+', 'A', 'g'), '[a-z]+', 'a', 'g'
    ))
    when 'decimal' then text is not null and (
        not regexp_full_match(text, '[-+]?(\d+[.,]?\d*|[.,]\d+)([eE][-+]?\d+)?')
        or try_cast(translate(text, ',', '.') as decimal(12, 2)) is null
    )
end

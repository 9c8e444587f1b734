with sizes as (
    select
        d.*,
        count(distinct file_id) as file_count,
        count(file_id) - count(distinct file_id) as record_count
    from (select *, unnest(['leads', 'conversions']) as export_name from deliveries) d
    left join export_records using (delivery_id, export_name)
    group by all
)
select
    delivery_id,
    export_name,
    file_count,
    record_count,
    lag(record_count) over (partition by export_name order by arrived_at, delivery_id) as previous_count,
    100 * (record_count - previous_count) / nullif(previous_count, 0) as change_pct,
    arrived_at at time zone 'UTC' > (export_date + interval 6 hour) at time zone 'Europe/Vienna' as is_late
from sizes

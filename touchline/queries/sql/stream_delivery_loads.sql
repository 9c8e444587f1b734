select
    delivery_id,
    export_name,
    file_id,
    bool_or(is_header and is_sound) as header_ok,
    count(*) - 1 as record_count,
    count(*) filter (not is_header and not is_sound) as malformed,
    header_ok and malformed = 0 as is_loadable
from validated_records
group by delivery_id, export_name, file_id

select
    delivery_id,
    export_name,
    file_id,
    if(is_header, 'unexpected header', 'malformed record') as problem,
    record_text as record
from validated_records
where not is_sound

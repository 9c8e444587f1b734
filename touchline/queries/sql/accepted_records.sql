select * from validated_records qualify bool_and(is_sound) over (partition by delivery_id, export_name) and not is_header

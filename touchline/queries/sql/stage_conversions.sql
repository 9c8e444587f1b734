select distinct * from cleaned_conversions

select * from stage_conversions

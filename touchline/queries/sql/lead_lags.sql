select lag, if(is_linked, 'linked', 'other') as lead_kind, count(*) as pairs from lag_pairs where lag >= 0 group by all

select 'raw_leads' as dataset, 'created_at' as column_name, lead_id as record_id, verbatim as raw_value, shape
from raw_leads
join date_texts on verbatim = created_at
where shape not in ('9999-99-99', '99.99.9999', '99/99/9999')
union all
select 'raw_conversions', 'signed_date', conversion_id, verbatim, shape
from raw_conversions
join date_texts on verbatim = signed_date
where shape not in ('9999-99-99', '99.99.9999', '99/99/9999')
union all
select
    'raw_conversions', 'premium', conversion_id, verbatim,
    regexp_replace(regexp_replace(translate(text, '012345678', '999999999'), '[A-Z]+', 'A', 'g'), '[a-z]+', 'a', 'g')
from raw_conversions
join premium_texts on verbatim = premium
where text is not null and amount is null

select 'contract_without_lead' as issue, count(*) as affected from orphan_contracts
union all select 'missing_premium', count(*) from link_contracts where premium is null
union all select 'negative_premium', count(*) from link_contracts where premium < 0
union all select 'repeated_lead_id', count(distinct lead_id) from duplicate_lead_rows
union all select 'missing_vertical_or_region', count(*) from stage_leads where vertical is null or region is null
union all select 'non_iso_date', count(*) from date_cells where shape <> '9999-99-99'
union all select 'decimal_comma', count(*) from raw_conversions where premium like '%,%'
union all
select 'email_spelling', count(verbatim) from raw_cells
where column_name = 'email' and verbatim is distinct from lower(text)
union all
select 'status_spelling', count(*) from raw_cells
where column_name = 'status' and (verbatim = 'aktiv' or verbatim <> coalesce(lower(text), ''))
union all select 'repeated_contract_row', surplus_rows from duplicate_summary where dataset = 'raw_conversions'
union all select 'name_with_several_domains', count(*) from check_one_domain_per_name
union all select 'named_lead_not_last', count(*) from leads_after_linked
union all
select 'lead_can_still_convert', coalesce(sum(leads), 0)::bigint from monthly_cohort_kpis where not is_complete

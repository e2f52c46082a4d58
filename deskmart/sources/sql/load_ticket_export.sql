with split as (
    select
        line_id,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){10}') as has_shape,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-3], '""', '"'), field[:-2]), '')
            for field in regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),')
        ] as f
    from ticket_export_lines
    where line_text not in (
        '', 'ticket_id,requester_email,requester_name,subject,status,priority,created_at,resolved_at,tags,partner_label'
    )
),
judged as (
    select
        line_id,
        case
            when not has_shape then 'shape'
            when not regexp_full_match(coalesce(f[1], ''), '[0-9]{1,18}') then 'ticket_id'
            when list_bool_or([t is distinct from try_cast(t as timestamp_s)::text for t in f[7:8]])
                or list_bool_or([length(t) <> 19 for t in f[7:8]]) then 'timestamp'
            when greatest(length(f[5]), length(f[6])) > 50 or greatest(length(f[4]), length(f[9])) > 500
                or greatest(length(f[2]), length(f[3]), length(f[10])) > 255 then 'length'
        end as reject_reason,
        if(reject_reason is null, f, null) as v
    from split
)
select
    line_id, reject_reason, v[1]::bigint as ticket_id, v[2] as requester_email, v[3] as requester_name,
    v[4] as subject, v[5] as status, v[6] as priority, v[7]::timestamp as created_at,
    v[8]::timestamp as resolved_at, v[9] as tags, v[10] as partner_label
from judged

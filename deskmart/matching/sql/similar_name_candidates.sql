-- DuckDB's levenshtein counts bytes, so each pair is first respelt with one byte per distinct character.
-- uses: untitled_tickets, resolve_requesters
with asked as (
    select ticket_id, trim(regexp_replace(strip_accents(untitled), '[-[:space:]]+', ' ', 'g'), ' ') as typed
    from untitled_tickets join resolve_requesters using (ticket_id) where resolved_investor_id is null
),
known as (
    select investor_id, trim(regexp_replace(strip_accents(lower(full_name)), '[-[:space:]]+', ' ', 'g'), ' ') as name
    from investors
),
near as (
    select typed, name, list_distinct(string_split(typed || name, '')) as alphabet
    from (select distinct typed from asked where length(typed) >= 5)
    join (select distinct name from known where length(name) >= 5)
        on abs(length(typed) - length(name)) <= 2
        and levenshtein(typed, name) <= if(strlen(typed || name) = length(typed || name), 2, 8)
),
measured as (
    select typed, name, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) for c in string_split(typed, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) for c in string_split(name, '')], '')
    )::int as distance
    from near
)
select ticket_id, investor_id, distance
from measured join asked using (typed) join known using (name) where distance <= 2

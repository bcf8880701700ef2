with rules(verdict, rule_host, rule_path) as (
    values ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), tails as (
    select page_id, if(contains(url, '://'), split_part(split_part(url[instr(url, '://') + 3:], '#', 1), '?', 1), '') as tail
    from pages
), parsed as (
    select page_id,
        translate(split_part(tail, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        tail[length(host) + 1:] as path
    from tails
)
select page_id, host, path,
    arg_max(rule_host || rule_path, length(rule_host || rule_path)) as rule,
    arg_max(verdict, length(rule_host || rule_path)) as verdict
from parsed left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
group by page_id, host, path

WITH revisions AS (
    SELECT *, {{integer: j->>'appSettingRevs'}}::HUGEINT AS settings_revs,
           {{integer: j->>'formRevs'}}::HUGEINT AS form_revs
    FROM {{history}} WHERE doctype = 'analysis' AND created IS NOT NULL
),
rises AS (
    SELECT day, greatest(settings_revs - lag(settings_revs) OVER timeline, 0) AS settings_rise,
           greatest(form_revs - lag(form_revs) OVER timeline, 0) AS form_rise
    FROM revisions
    WINDOW timeline AS (PARTITION BY url_id ORDER BY created, id)
)
SELECT date_trunc('month', day)::DATE AS month,
       try_cast(sum(settings_rise) AS BIGINT) AS settings_deploys,
       try_cast(sum(form_rise) AS BIGINT) AS form_changes
FROM rises
GROUP BY month

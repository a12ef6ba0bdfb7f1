-- Pages with 100 views a day or more and three times what the stored hours of the week before lead to expect.
WITH lines AS (
    SELECT DISTINCT line_id, hour_path, project, page_title, views FROM wiki_pageviews
), hours AS (
    SELECT CAST(strptime(hour_path[1:10], '%Y/%m/%d') AS DATE) AS day, count(DISTINCT hour_path) AS hours FROM lines GROUP BY ALL
), pages AS (
    SELECT CAST(strptime(hour_path[1:10], '%Y/%m/%d') AS DATE) AS day, regexp_replace(lower(project), '\.m$', '') AS wiki,
           trim(nfc_normalize(replace(page_title, '_', ' ')), ' ') AS title, sum(views) AS views
    FROM lines WHERE views IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL
), levels AS (
    SELECT p.day, p.wiki, p.title, p.views, h.hours,
           (SELECT sum(o.hours) FROM hours o WHERE o.day BETWEEN p.day - 7 AND p.day - 1) AS hours_before,
           coalesce((SELECT sum(o.views) FROM pages o WHERE o.wiki = p.wiki AND o.title = p.title
                     AND o.day BETWEEN p.day - 7 AND p.day - 1), 0) AS views_before
    FROM pages p JOIN hours h USING (day) WHERE p.title <> '' AND p.views >= 100
)
SELECT day, wiki, title, CAST(views AS BIGINT) AS views, CAST(views_before AS DOUBLE) / hours_before * hours AS expected
FROM levels WHERE hours_before > 0 AND views * hours_before >= 3 * views_before * hours

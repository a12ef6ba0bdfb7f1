-- Page views and audience per day and movie title, over days with any stored page views.
WITH lines AS (
    SELECT DISTINCT line_id, CAST(strptime(hour_path[1:10], '%Y/%m/%d') AS DATE) AS day, page_title, views FROM wiki_pageviews
), pages AS (
    SELECT day, trim(nfc_normalize(replace(page_title, '_', ' ')), ' ') AS title, sum(views) AS views
    FROM lines WHERE views IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL
), titles AS (
    SELECT DISTINCT movieCd, trim(nfc_normalize(replace(movieNm, '_', ' ')), ' ') AS title
    FROM daily_feed WHERE movieCd IS NOT NULL AND movieNm IS NOT NULL
), openings AS (
    SELECT title, min(CAST(try_strptime(openDt, '%Y-%m-%d') AS DATE)) AS opening
    FROM titles JOIN daily_feed USING (movieCd) WHERE regexp_full_match(openDt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY ALL
), figures AS (
    SELECT CAST(strptime(dt, '%Y%m%d') AS DATE) AS day, movieCd, max(audiCnt) AS audience FROM daily_feed
    WHERE movieCd IS NOT NULL AND audiCnt IS NOT NULL
      AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL GROUP BY ALL
), attendance AS (
    SELECT day, title, sum(audience) AS audience FROM figures JOIN titles USING (movieCd) GROUP BY ALL
)
SELECT day, title, CAST(coalesce(p.views, 0) AS BIGINT) AS views, CAST(a.audience AS BIGINT) AS audience,
       CAST(day - opening AS INTEGER) AS days_from_opening
FROM pages p FULL JOIN attendance a USING (day, title) LEFT JOIN openings USING (title)
WHERE title <> '' AND title IN (SELECT title FROM titles) AND day IN (SELECT day FROM lines)

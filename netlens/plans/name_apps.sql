-- Packets tagged with each matching application rule, then named.
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
names AS (
    SELECT DISTINCT TRY_CAST(trim(string_split(l, ',')[1]) AS INTEGER) AS tagid,
        TRY_CAST(trim(string_split(l, ',')[2]) AS INTEGER) AS appclassids, trim(string_split(l, ',')[3]) AS appclassname,
        TRY_CAST(trim(string_split(l, ',')[4]) AS INTEGER) AS appids, trim(string_split(l, ',')[5]) AS appname
    FROM cfg WHERE file = 'app_names.csv' AND l <> ''
),
t AS ({{tag_app}})
SELECT t.* EXCLUDE (appport), n.appclassname, n.appname FROM t LEFT JOIN names n ON t.tagids = n.tagid

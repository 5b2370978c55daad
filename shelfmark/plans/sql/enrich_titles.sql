-- Titles with binding and author, without and with the date.
-- uses: unquote_titles, book_details
WITH parts AS (
    SELECT store, product_id, new_title AS t, binding AS b, short_author AS a,
           unnest([false, true]) AS dated, unnest([NULL, short_date]) AS d
    FROM unquote_titles JOIN book_details USING (store, product_id)
), suffixed AS (
    SELECT *, regexp_replace(t, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS stripped,
           if(ends_with(t, ')'),
              ['- ' || b || ' ' || d || ' ' || a, '- ' || b || ' ' || d, '- ' || b || ' By ' || a, '- ' || b],
              ['(' || b || ' - ' || d || ' - ' || a || ')', '(' || b || ' - ' || d || ')',
               '(' || b || ' By ' || a || ')', '(' || b || ')']) AS suffixes,
           [if(length(t) <= 190, suffixes[1], NULL), if(a IS NULL, suffixes[2], NULL), suffixes[3], suffixes[4]]
               AS usable
    FROM parts
), titled AS (
    SELECT *, CASE WHEN regexp_matches(string_split(t, '(')[-1], 'Paperback|Hardcover') THEN t
                   WHEN coalesce(b, '') = '' OR stripped = '' THEN stripped
                   ELSE coalesce(t || ' ' || list_filter(usable, lambda s: length(s) + length(t) < 255)[1], t) END
                       AS title
    FROM suffixed
)
SELECT store, product_id, max(title) FILTER (NOT dated) AS plain_title, max(title) FILTER (dated) AS dated_title
FROM titled GROUP BY ALL

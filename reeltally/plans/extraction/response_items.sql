-- Every item of every response, with its publication date if that is a real one.
WITH items AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.items[*]') AS item, unnest(range(1, item_count + 1)) AS item_nr
    FROM {{parsed_responses}}
    WHERE item_count > 0
)
SELECT *, try_cast(regexp_extract(item ->> '$.snippet.publishedAt', '^\d{4}-\d\d-\d\d') AS DATE) AS created_on
FROM items

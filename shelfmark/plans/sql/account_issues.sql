-- Accounts, their issues and the issues' examples.
-- uses: page_items
WITH issues AS (
    SELECT *, unnest(range(least(issue_count, 1), issue_count + 1))::INT AS issue_no
    FROM (SELECT *, json_extract(item, '$.dataQualityIssues[*]') AS issues, coalesce(len(issues), 0)::INT AS issue_count
          FROM page_items WHERE endpoint = 'account_status')
), examples AS (
    SELECT *, unnest(range(least(example_count, 1), example_count + 1))::INT AS example_no
    FROM (SELECT *, issues[issue_no] AS issue, json_extract(issue, '$.exampleItems[*]') AS examples,
                 coalesce(len(examples), 0)::INT AS example_count
          FROM issues)
)
SELECT store, call_id, item_no AS account_no, issue_no, example_no, item ->> 'accountId' AS account_id, issue_count,
       issue ->> 'id' AS issue_id, issue ->> 'severity' AS severity, (issue ->> 'numItems')::BIGINT AS num_items,
       example_count, examples[example_no] ->> 'itemId' AS item_id, examples[example_no] ->> 'title' AS item_title
FROM examples

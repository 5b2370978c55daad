-- Each archived feed call once, with the bodies that are valid JSON.
SELECT *, if(json_valid(request_body), request_body, NULL)::JSON AS request,
       if(json_valid(response_body), response_body, NULL)::JSON AS response
FROM (SELECT DISTINCT * FROM feed_calls)

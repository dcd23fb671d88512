SELECT DISTINCT response_id, fetched_at, wb_code, indicator_code, status,
       CASE WHEN json_valid(body) THEN body END AS document
FROM indicator_responses

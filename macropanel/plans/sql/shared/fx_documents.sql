SELECT DISTINCT response_id, fetched_at, currency_code, status,
       CASE WHEN json_valid(body) THEN body END AS document
FROM fx_responses

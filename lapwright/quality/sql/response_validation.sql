-- The verdict on every attempt.
SELECT response_id, verdict, records, is_last FROM judged_responses

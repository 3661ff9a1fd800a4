-- The records that a refresh loads.
SELECT * FROM needed_requests JOIN response_records USING (base_url, endpoint, params) WHERE is_last

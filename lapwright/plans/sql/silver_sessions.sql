-- Sessions with typed dates and their weekend's name.
SELECT s.meeting_key, s.* EXCLUDE (meeting_key), meeting_name
FROM dated_sessions s
LEFT JOIN raw_meetings USING (meeting_key)

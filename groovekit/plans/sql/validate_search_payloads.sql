-- Validity, reason and item count of each search response.
SELECT response_id, valid, reason, n_items FROM ({search_payload_checks})

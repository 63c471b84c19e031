-- Validity, reason and album count of each distinct album-track response.
SELECT response_id, valid, reason, n_albums FROM ({track_payload_checks})

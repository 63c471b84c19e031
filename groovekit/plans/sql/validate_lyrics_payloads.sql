-- Validity, reason and track count of each lyrics response.
SELECT response_id, album_id, valid, reason, n_tracks FROM ({lyrics_payload_checks})

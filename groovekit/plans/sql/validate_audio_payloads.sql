-- Validity, reason and record count of each distinct audio response.
SELECT response_id, valid, reason, n_features FROM ({audio_payload_checks})

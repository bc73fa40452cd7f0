WITH records AS (
    SELECT DISTINCT record_no, warc_type, record_id, concurrent_to, target_uri, epoch_us(warc_date) AS micros
    FROM warc_records
)
SELECT
    request.record_no AS request_no,
    response.record_no AS response_no,
    request.target_uri,
    floor((response.micros - request.micros) / 1e6)::BIGINT AS wait_seconds
FROM records AS request
LEFT JOIN records AS response
    ON response.warc_type IN ('response', 'revisit')
    AND response.record_id = request.concurrent_to
    AND abs(response.micros - request.micros) <= 600000000
WHERE request.warc_type = 'request'

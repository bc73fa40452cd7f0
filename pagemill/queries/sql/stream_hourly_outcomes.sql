SELECT
    to_timestamp(floor(epoch(warc_date) / 3600) * 3600) AS hour_start,
    coalesce(reject_reason, 'page') AS outcome,
    count(*) AS records,
    sum(coalesce(octet_length(body), 0))::BIGINT AS body_bytes
FROM {{assessed_records}}
WHERE epoch_us(loaded_at) - epoch_us(warc_date) <= 72 * 3600000000
GROUP BY ALL

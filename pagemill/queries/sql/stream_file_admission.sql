SELECT
    file_path,
    CASE
        WHEN contains(file_path, 'COPYING') THEN 'uploading'
        WHEN modified_at < TIMESTAMPTZ '2017-01-09 03:00:00+00' THEN 'before_start'
        WHEN epoch_us(arrived_at) - epoch_us(modified_at) > 600000000 THEN 'too_old'
        ELSE 'taken'
    END AS decision,
    floor((epoch_us(arrived_at) - epoch_us(modified_at)) / 1e6)::BIGINT AS age_seconds
FROM warc_files

-- Raw rows failing a check, with the first reason that applies.
SELECT * FROM (
  SELECT "timestamp", index1, blob1, blob2, blob3, blob4, blob5, blob6, blob7, double1, double2, _sample_interval,
    CASE
      WHEN coalesce(blob1, '') = '' AND NOT coalesce(regexp_full_match(index1, 'anon_[0-9]+_[0-9]+'), FALSE)
        THEN 'bad_index'
      WHEN double2 IS NULL OR CAST(double2 AS VARCHAR) ILIKE '%nan' OR double2 <> floor(double2) OR double2 < 100 OR double2 > 599
        THEN 'bad_status'
      WHEN double1 IS NULL OR CAST(double1 AS VARCHAR) ILIKE '%nan' OR double1 < 0 THEN 'bad_latency'
      WHEN _sample_interval IS NULL OR _sample_interval < 1 THEN 'bad_weight'
    END AS reason
  FROM request_log
) WHERE reason IS NOT NULL

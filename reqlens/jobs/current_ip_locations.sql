-- One current row per IP: its latest answer of any status or age.
SELECT ip, status, message, country, country_code, region, region_name, city, zip, lat, lon, timezone,
  isp, org, asn, fetched_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ip ORDER BY fetched_at DESC, status DESC NULLS LAST, message DESC NULLS LAST,
      country DESC NULLS LAST, country_code DESC NULLS LAST, region DESC NULLS LAST,
      region_name DESC NULLS LAST, city DESC NULLS LAST, zip DESC NULLS LAST, lat DESC NULLS LAST,
      lon DESC NULLS LAST, timezone DESC NULLS LAST, isp DESC NULLS LAST, org DESC NULLS LAST,
      asn DESC NULLS LAST) AS rn
  FROM ip_lookups
) WHERE rn = 1

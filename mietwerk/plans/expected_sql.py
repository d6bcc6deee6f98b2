"""DuckDB SQL stating what some jobs return, over tables registered as views.

Used by the tests as an independent statement of the expected rows.
"""

from __future__ import annotations

KNOWN_COUNTS_SQL = """
SELECT site, COUNT(*) AS n FROM rentals GROUP BY site
"""

KNOWN_IDS_SQL = """
SELECT DISTINCT site, offer_id FROM rentals
WHERE site IN ('wg-gesucht', 'immoscout') AND offer_id IS NOT NULL
"""

STORED_DUPLICATE_OFFERS_SQL = """
SELECT site, offer_id, COUNT(*) AS n, MIN(id) AS first_id, list_sort(list(id)) AS ids
FROM rentals GROUP BY site, offer_id HAVING COUNT(*) > 1
"""

SORTED_KNOWN_IDS_SQL = """
SELECT site, row_number() OVER (PARTITION BY site ORDER BY offer_id) AS pos, offer_id
FROM rentals WHERE site IN ('wg-gesucht', 'immoscout') AND offer_id IS NOT NULL
"""

GAZETTEER_BY_POSTCODE_SQL = """
SELECT CAST(trim(postal_code) AS INTEGER) AS postcode, AVG(latitude) AS latitude,
       AVG(longitude) AS longitude, COUNT(*) AS n_places
FROM gazetteer WHERE regexp_full_match(trim(postal_code), '[0-9]+')
GROUP BY 1
"""

DEDUP_CAPTURES_SQL = """
SELECT site, url, capture_id, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY site, url
                               ORDER BY fetched_at ASC NULLS LAST, capture_id) AS rn
  FROM api_captures WHERE kind = 'detail') WHERE rn = 1
"""

SEARCH_GRID_SQL = """
WITH slots AS (
  SELECT s.*, v.dim_value FROM searches s,
  LATERAL (SELECT unnest(CASE WHEN len(s.dim_values) > 0 THEN s.dim_values ELSE [NULL] END) AS dim_value) v
), pages AS (
  SELECT slots.*, p.page FROM slots, LATERAL (SELECT unnest(range(1, slots.pages + 1)) AS page) p
)
SELECT search_id, site, dim_value, CAST(page AS INTEGER) AS page,
       base_url || CASE WHEN contains(base_url, '?') THEN '&' ELSE '?' END ||
       concat_ws('&',
         CASE WHEN dim_value IS NOT NULL AND dim_param IS NOT NULL THEN dim_param || '=' || dim_value END,
         fixed_params,
         CASE WHEN size_param IS NOT NULL AND page_size IS NOT NULL THEN size_param || '=' || CAST(page_size AS VARCHAR) END,
         page_param || '=' || CAST(page AS VARCHAR)) AS url
FROM pages
"""

RUN_STAMP_SQL = """
SELECT DISTINCT fetched_at, strftime(fetched_at AT TIME ZONE 'UTC', '%y%m%d_%H%M') AS stamp
FROM api_captures WHERE fetched_at IS NOT NULL
"""

NEWEST_OFFERS_SQL = """
WITH firsts AS (
  SELECT site, url, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site, url
                                 ORDER BY fetched_at ASC NULLS LAST, capture_id) AS rn
    FROM api_captures WHERE kind = 'detail' AND site IN ('wg-gesucht', 'immoscout')) WHERE rn = 1
)
SELECT site, url, fetched_at, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY fetched_at DESC NULLS LAST, url) AS rank
  FROM firsts) WHERE rank <= 100
"""

APPROX_DISTINCT_OFFERS_SQL = """
SELECT site, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(COUNT(DISTINCT url) AS DOUBLE) AS n_offers_est
FROM api_captures WHERE kind = 'detail' AND fetched_at IS NOT NULL GROUP BY 1, 2
"""

SCAN_RENTALS_SQL = """
SELECT * FROM rentals
"""

SCAN_CAPTURES_SQL = """
SELECT capture_id, site, kind, url, body, fetched_at FROM api_captures
UNION ALL
SELECT capture_id, site, kind, url, html AS body, fetched_at FROM page_captures
"""


def all_sql() -> dict[str, str]:
    return {
        "scan_rentals": SCAN_RENTALS_SQL,
        "scan_captures": SCAN_CAPTURES_SQL,
        "known_counts": KNOWN_COUNTS_SQL,
        "known_ids": KNOWN_IDS_SQL,
        "stored_duplicate_offers": STORED_DUPLICATE_OFFERS_SQL,
        "sorted_known_ids": SORTED_KNOWN_IDS_SQL,
        "gazetteer_by_postcode": GAZETTEER_BY_POSTCODE_SQL,
        "dedup_captures": DEDUP_CAPTURES_SQL,
        "search_grid": SEARCH_GRID_SQL,
        "run_stamp": RUN_STAMP_SQL,
        "newest_offers": NEWEST_OFFERS_SQL,
        "approx_distinct_offers": APPROX_DISTINCT_OFFERS_SQL,
    }

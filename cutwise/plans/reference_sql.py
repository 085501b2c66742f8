"""The model restated in plain SQL (DuckDB dialect), as an independent check of the jobs.

Each constant is a complete query over the input tables ``cut_files``,
``cut_rows`` and ``lookup_requests`` registered as views. The version history
here is computed differently from the Spark replay: versions are islands of
consecutive applied batches carrying the same hash (gaps and islands), and
changes come from joining each batch with the one before it. Tests run both
and compare.
"""

from __future__ import annotations

_BUSINESS = 'id_cliente, movement_date, product, amount, description, fund, "type", commercial_name'

# The deliveries that the loader takes: the first of each file name, in arrival order.
_TAKEN = """
  SELECT delivery_id, file_name, cut_date, delivered_at AS loaded_at, columns,
         row_number() OVER (ORDER BY delivered_at, file_name) AS load_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS rn
        FROM cut_files) f
  WHERE rn = 1
"""

# Shared common table expressions: taken deliveries, raw, cleaned and staged rows,
# applied batches, versions, changes, tombstones, labelled history and current rows.
MODEL_CTES = f"""
WITH
taken AS ({_TAKEN}),
raw AS (
  SELECT r.delivery_id, r.row_no,
    CASE WHEN list_contains(t.columns, 'id_cliente') THEN r.id_cliente END AS id_cliente,
    CASE WHEN list_contains(t.columns, 'date') THEN r."date" END AS "date",
    CASE WHEN list_contains(t.columns, 'product') THEN r.product END AS product,
    CASE WHEN list_contains(t.columns, 'amount') THEN r.amount END AS amount,
    CASE WHEN list_contains(t.columns, 'description') THEN r.description END AS description,
    CASE WHEN list_contains(t.columns, 'fund') THEN r.fund END AS fund,
    CASE WHEN list_contains(t.columns, 'type') THEN r."type" END AS "type",
    CASE WHEN list_contains(t.columns, 'commercial_name') THEN r.commercial_name END AS commercial_name,
    t.file_name AS source_file, t.loaded_at,
    strftime(timezone('UTC', t.loaded_at), '%Y-%m') AS load_month
  FROM cut_rows r JOIN taken t USING (delivery_id)
),
cleaned AS (
  SELECT delivery_id, row_no, source_file, loaded_at,
    nullif(trim(id_cliente, ' '), '') AS id_cliente,
    CASE WHEN regexp_matches("date", '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN CAST(try_strptime(substr("date", 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches("date", '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
           THEN CAST(try_strptime("date", '%d/%m/%Y') AS DATE) END AS movement_date,
    nullif(trim(product, ' '), '') AS product,
    CASE WHEN regexp_matches(amount, '^-?[0-9]+(\\.[0-9]+)?$')
           THEN TRY_CAST(round(TRY_CAST(amount AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS amount,
    nullif(trim(description, ' '), '') AS description,
    lower(nullif(trim(regexp_replace(fund, '[ \\t\\n\\v\\f\\r]+', ' ', 'g'), ' '), '')) AS fund,
    CASE WHEN lower(trim("type", ' ')) IN ('entrada', 'in') THEN 'entrada'
         WHEN lower(trim("type", ' ')) IN ('salida', 'out') THEN 'salida' END AS "type",
    lower(nullif(trim(commercial_name, ' '), '')) AS commercial_name
  FROM raw
),
hashed AS (
  SELECT *,
    md5(concat_ws('|', coalesce(id_cliente, '~'), coalesce(CAST(movement_date AS VARCHAR), '~'),
                  coalesce(product, '~'), coalesce(fund, '~'), coalesce("type", '~'))) AS transaction_id,
    md5(concat_ws('|', coalesce(CAST(amount AS VARCHAR), '~'), coalesce(description, '~'),
                  coalesce(commercial_name, '~'))) AS row_hash
  FROM cleaned WHERE id_cliente IS NOT NULL
),
staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, id_cliente, movement_date, product, fund, "type"
                                 ORDER BY row_no DESC) AS rn
    FROM hashed) WHERE rn = 1
),
tracked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, transaction_id ORDER BY row_no DESC) AS rn
    FROM staged) WHERE rn = 1
),
batches AS (
  SELECT t.*, row_number() OVER (ORDER BY t.load_seq) AS batch_no
  FROM taken t WHERE t.delivery_id IN (SELECT delivery_id FROM staged)
),
numbered AS (
  SELECT s.*, b.batch_no FROM tracked s JOIN batches b USING (delivery_id)
),
islands AS (
  SELECT *, batch_no - row_number() OVER (PARTITION BY transaction_id, row_hash ORDER BY batch_no) AS island
  FROM numbered
),
spans AS (
  SELECT transaction_id, row_hash, island, min(batch_no) AS first_no, max(batch_no) AS last_no
  FROM islands GROUP BY transaction_id, row_hash, island
),
history AS (
  SELECT n.transaction_id, {', '.join('n.' + c for c in _BUSINESS.split(', '))}, n.row_hash, n.source_file,
         n.delivery_id, n.loaded_at AS valid_from, c.loaded_at AS valid_to
  FROM spans s
  JOIN numbered n ON n.transaction_id = s.transaction_id AND n.batch_no = s.first_no
  LEFT JOIN batches c ON c.batch_no = s.last_no + 1
),
changes AS (
  SELECT b.delivery_id, b.batch_no, x.* FROM (
    SELECT coalesce(cur.batch_no, prv.batch_no + 1) AS at_no,
           coalesce(cur.transaction_id, prv.transaction_id) AS transaction_id,
           coalesce(cur.id_cliente, prv.id_cliente) AS id_cliente,
           coalesce(cur.movement_date, prv.movement_date) AS movement_date,
           CASE WHEN prv.transaction_id IS NULL THEN 'new'
                WHEN cur.transaction_id IS NULL THEN 'deleted'
                WHEN cur.row_hash <> prv.row_hash THEN 'corrected' ELSE 'unchanged' END AS change,
           cur.transaction_id IS NOT NULL AND prv.transaction_id IS NULL
             AND EXISTS (SELECT 1 FROM numbered e WHERE e.transaction_id = cur.transaction_id
                         AND e.batch_no < cur.batch_no) AS returned,
           prv.amount AS prev_amount, prv.description AS prev_description,
           prv.commercial_name AS prev_commercial_name,
           cur.amount, cur.description, cur.commercial_name
    FROM numbered cur
    FULL OUTER JOIN numbered prv
      ON prv.transaction_id = cur.transaction_id AND prv.batch_no = cur.batch_no - 1
  ) x JOIN batches b ON b.batch_no = x.at_no
),
tombstones AS (
  SELECT h.transaction_id, {', '.join('h.' + c for c in _BUSINESS.split(', '))},
         t.file_name AS source_file, t.delivery_id, h.valid_to AS valid_from,
         (SELECT min(n.valid_from) FROM history n
          WHERE n.transaction_id = h.transaction_id AND n.valid_from > h.valid_to) AS valid_to,
         true AS is_deleted
  FROM history h JOIN taken t ON t.loaded_at = h.valid_to
  WHERE NOT EXISTS (SELECT 1 FROM history n
                    WHERE n.transaction_id = h.transaction_id AND n.valid_from = h.valid_to)
),
labelled AS (
  SELECT *, CASE WHEN is_deleted THEN 'deleted'
                 WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY valid_from) = 1 THEN 'new'
                 ELSE 'corrected' END AS event_type
  FROM (SELECT transaction_id, {_BUSINESS}, source_file, delivery_id, valid_from, valid_to,
               false AS is_deleted FROM history
        UNION ALL
        SELECT transaction_id, {_BUSINESS}, source_file, delivery_id, valid_from, valid_to,
               is_deleted FROM tombstones) u
),
current_rows AS (
  SELECT transaction_id, {_BUSINESS}, valid_from, valid_from AS last_updated_at
  FROM history WHERE valid_to IS NULL
),
by_product AS (
  SELECT product, fund, "type", count(*) AS transaction_count,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
         count(amount) AS n_amounts,
         CAST(sum(amount) * 100 AS HUGEINT) AS cents
  FROM current_rows GROUP BY product, fund, "type"
),
flow AS (
  SELECT movement_date, product,
    CAST(sum(CASE WHEN "type" = 'entrada' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_entradas,
    CAST(sum(CASE WHEN "type" = 'salida' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_salidas,
    CAST(sum(CASE WHEN "type" = 'entrada' THEN amount WHEN "type" = 'salida' THEN -amount ELSE 0 END)
         AS DECIMAL(28,2)) AS net_flow
  FROM current_rows WHERE movement_date IS NOT NULL GROUP BY movement_date, product
)
"""

_HISTORY_COLUMNS = f"transaction_id, {_BUSINESS}, row_hash, source_file, delivery_id, valid_from, valid_to"
_CURRENT_COLUMNS = f"transaction_id, {_BUSINESS}, valid_from, last_updated_at"
_STAGED_COLUMNS = f"transaction_id, {_BUSINESS}, source_file, delivery_id, loaded_at, row_no, row_hash"
_RAW_COLUMNS = (
    'delivery_id, row_no, id_cliente, "date", product, amount, description, fund, "type", '
    "commercial_name, source_file, loaded_at, load_month"
)

RAW_ROWS_SQL = MODEL_CTES + f"SELECT {_RAW_COLUMNS} FROM raw"

STAGED_TRANSACTIONS_SQL = MODEL_CTES + f"SELECT {_STAGED_COLUMNS} FROM staged"

CLEANED_ROWS_SQL = MODEL_CTES + f"""
SELECT delivery_id, row_no, {_BUSINESS}, id_cliente IS NOT NULL AS has_client FROM cleaned
"""

VERSION_HISTORY_SQL = MODEL_CTES + f"SELECT {_HISTORY_COLUMNS} FROM history"

CURRENT_TRANSACTIONS_SQL = MODEL_CTES + f"SELECT {_CURRENT_COLUMNS} FROM current_rows"

LABELLED_HISTORY_SQL = MODEL_CTES + f"""
SELECT transaction_id, {_BUSINESS}, source_file, delivery_id, valid_from, valid_to, is_deleted, event_type
FROM labelled
"""

CLIENT_LABELLED_HISTORY_SQL = MODEL_CTES + f"""
SELECT transaction_id, {_BUSINESS}, source_file, delivery_id, valid_from, valid_to, false AS is_deleted,
       CASE WHEN row_number() OVER (PARTITION BY id_cliente ORDER BY valid_from, transaction_id) = 1
            THEN 'new' ELSE 'corrected' END AS event_type
FROM history
"""

TOMBSTONES_SQL = MODEL_CTES + f"""
SELECT transaction_id, {_BUSINESS}, source_file, delivery_id, valid_from, valid_to, is_deleted FROM tombstones
"""

CUT_CHANGES_SQL = MODEL_CTES + "SELECT delivery_id, transaction_id, change, returned FROM changes"

STATE_AS_OF_SQL = MODEL_CTES + f"""
SELECT transaction_id, {_BUSINESS}, valid_from, valid_from AS last_updated_at FROM history
WHERE valid_from <= TIMESTAMPTZ '2026-09-21 12:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2026-09-21 12:00:00+00' < valid_to)
"""

TRANSACTION_LIFECYCLE_SQL = MODEL_CTES + """
SELECT h.transaction_id, arg_min(h.id_cliente, h.valid_from) AS id_cliente, min(h.valid_from) AS first_seen,
       count(*) AS version_count,
       coalesce((SELECT count(*) FROM tombstones t WHERE t.transaction_id = h.transaction_id), 0) AS deletion_count,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM history p WHERE p.transaction_id = h.transaction_id
                                      AND p.valid_to = h.valid_from)) AS correction_count,
       bool_or(h.valid_to IS NULL) AS is_live,
       max(greatest(h.valid_from, coalesce(h.valid_to, h.valid_from))) AS last_change
FROM history h GROUP BY h.transaction_id
"""

CLIENT_CHANGE_SUMMARY_SQL = MODEL_CTES + """
SELECT delivery_id, id_cliente,
       count(*) FILTER (WHERE change = 'new') AS new_count,
       count(*) FILTER (WHERE change = 'corrected') AS corrected_count,
       count(*) FILTER (WHERE change = 'deleted') AS deleted_count
FROM changes WHERE change <> 'unchanged' GROUP BY delivery_id, id_cliente
"""

CORRECTION_DETAILS_SQL = MODEL_CTES + """
SELECT delivery_id, transaction_id, id_cliente, prev_amount AS old_amount, amount AS new_amount,
       CAST(amount - prev_amount AS DECIMAL(19,2)) AS amount_delta,
       amount IS DISTINCT FROM prev_amount AS amount_changed,
       description IS DISTINCT FROM prev_description AS description_changed,
       commercial_name IS DISTINCT FROM prev_commercial_name AS merchant_changed
FROM changes WHERE change = 'corrected'
"""

CUT_LOAD_SUMMARY_SQL = MODEL_CTES + """
SELECT t.delivery_id, t.file_name AS source_file,
  (SELECT count(*) FROM raw r WHERE r.delivery_id = t.delivery_id) AS raw_rows,
  (SELECT count(*) FROM cleaned c WHERE c.delivery_id = t.delivery_id AND c.id_cliente IS NOT NULL) AS with_client,
  (SELECT count(*) FROM staged s WHERE s.delivery_id = t.delivery_id) AS staged_rows,
  (SELECT count(*) FROM changes c WHERE c.delivery_id = t.delivery_id AND c.change = 'new') AS new_count,
  (SELECT count(*) FROM changes c WHERE c.delivery_id = t.delivery_id AND c.change = 'corrected') AS corrected_count,
  (SELECT count(*) FROM changes c WHERE c.delivery_id = t.delivery_id AND c.change = 'deleted') AS deleted_count,
  (SELECT count(*) FROM changes c WHERE c.delivery_id = t.delivery_id AND c.change = 'unchanged') AS unchanged_count,
  EXISTS (SELECT 1 FROM staged s WHERE s.delivery_id = t.delivery_id) AS applied
FROM taken t
"""

BACKDATED_NEW_TRANSACTIONS_SQL = MODEL_CTES + """
SELECT c.delivery_id, c.transaction_id, c.id_cliente, c.movement_date, b.cut_date,
       CAST(b.cut_date - c.movement_date AS INTEGER) AS lag_days
FROM changes c JOIN batches b USING (delivery_id)
WHERE c.change = 'new' AND NOT c.returned AND b.batch_no > 1
  AND c.movement_date IS NOT NULL AND c.movement_date < b.cut_date - INTERVAL 3 DAY
"""

INSIGHTS_BY_PRODUCT_SQL = MODEL_CTES + """
SELECT product, fund, "type", transaction_count, total_amount,
       CASE WHEN n_amounts > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n_amounts) // (2 * n_amounts))
                                         AS DECIMAL(38,0)) / 100 END::DECIMAL(18,2) AS avg_amount
FROM by_product ORDER BY total_amount DESC NULLS FIRST
"""

EVENT_COUNTS_SQL = MODEL_CTES + """
SELECT delivery_id, source_file, event_type, count(*) AS event_count
FROM labelled GROUP BY delivery_id, source_file, event_type ORDER BY source_file, event_type
"""

CLIENT_EVENT_COUNTS_SQL = MODEL_CTES + """
SELECT delivery_id, source_file, event_type, count(*) AS event_count FROM (
  SELECT delivery_id, source_file,
         CASE WHEN row_number() OVER (PARTITION BY id_cliente ORDER BY valid_from, transaction_id) = 1
              THEN 'new' ELSE 'corrected' END AS event_type
  FROM history) x
GROUP BY delivery_id, source_file, event_type ORDER BY source_file, event_type
"""

VOLUME_BY_PRODUCT_FUND_SQL = MODEL_CTES + """
SELECT product, fund, CAST(sum(transaction_count) AS BIGINT) AS transaction_count
FROM by_product GROUP BY product, fund ORDER BY product ASC NULLS LAST, fund ASC NULLS LAST
"""

NET_FLOW_SQL = MODEL_CTES + "SELECT * FROM flow ORDER BY movement_date ASC NULLS LAST, product ASC NULLS LAST"

NET_FLOW_HEAD_SQL = NET_FLOW_SQL + " LIMIT 10"

NET_FLOW_SERIES_SQL = MODEL_CTES + """
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY movement_date) AS INTEGER) AS point,
       movement_date, net_flow
FROM flow ORDER BY product ASC NULLS FIRST, point
"""

DISTINCT_PRODUCTS_SQL = MODEL_CTES + "SELECT DISTINCT product FROM flow ORDER BY product ASC NULLS FIRST"

TOTAL_TRANSACTION_COUNT_SQL = MODEL_CTES + (
    "SELECT CAST(coalesce(sum(transaction_count), 0) AS BIGINT) AS transaction_count FROM by_product"
)

LAYER_ROW_COUNTS_SQL = MODEL_CTES + """
SELECT 'raw' AS layer, count(*) AS row_count FROM raw WHERE id_cliente = 'CLI000417'
UNION ALL SELECT 'staging', count(*) FROM staged WHERE id_cliente = 'CLI000417'
UNION ALL SELECT 'snapshot', count(*) FROM history WHERE id_cliente = 'CLI000417'
UNION ALL SELECT 'history', count(*) FROM labelled WHERE id_cliente = 'CLI000417'
UNION ALL SELECT 'current', count(*) FROM current_rows
"""

CURRENT_BY_DATE_SQL = MODEL_CTES + (
    f"SELECT {_CURRENT_COLUMNS} FROM current_rows ORDER BY movement_date ASC NULLS LAST"
)

PAGE_TRANSACTIONS_SQL = MODEL_CTES + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY id_cliente, transaction_id) AS position, {_CURRENT_COLUMNS}
  FROM current_rows) p
WHERE position > 0 AND position <= 100 ORDER BY position
"""

CLIENT_TRANSACTIONS_SQL = MODEL_CTES + (
    f"SELECT {_CURRENT_COLUMNS} FROM current_rows WHERE id_cliente = 'CLI000417'"
)

PROCESSED_FILES_SQL = MODEL_CTES + """
SELECT file_name AS filename, md5(file_name || '|' || CAST(delivery_id AS VARCHAR)) AS batch_id,
       loaded_at AS processed_at,
       (SELECT count(*) FROM cut_rows r WHERE r.delivery_id = t.delivery_id) AS row_count
FROM taken t
"""

TRACE_CLIENT_RAW_SQL = MODEL_CTES + (
    f"SELECT {_RAW_COLUMNS} FROM raw WHERE id_cliente = 'CLI000417' ORDER BY \"date\" ASC NULLS LAST"
)

TRACE_CLIENT_STAGING_SQL = MODEL_CTES + f"""
SELECT {_STAGED_COLUMNS} FROM staged WHERE id_cliente = 'CLI000417'
ORDER BY movement_date ASC NULLS LAST, loaded_at ASC NULLS LAST
"""

TRACE_CLIENT_SNAPSHOT_SQL = MODEL_CTES + f"""
SELECT {_HISTORY_COLUMNS} FROM history WHERE id_cliente = 'CLI000417'
ORDER BY movement_date ASC NULLS LAST, valid_from ASC NULLS LAST
"""

TRACE_CLIENT_HISTORY_SQL = MODEL_CTES + f"""
SELECT transaction_id, {_BUSINESS}, source_file, delivery_id, valid_from, valid_to, is_deleted, event_type
FROM labelled WHERE id_cliente = 'CLI000417' ORDER BY movement_date ASC NULLS LAST, valid_from ASC NULLS LAST
"""

LATEST_CUT_SQL = MODEL_CTES + f"""
SELECT {_STAGED_COLUMNS} FROM staged
WHERE delivery_id = (SELECT delivery_id FROM batches ORDER BY batch_no DESC LIMIT 1)
"""

SCAN_DELIVERY_SQL = """
SELECT r.row_no,
  CASE WHEN list_contains(f.columns, 'id_cliente') THEN r.id_cliente END AS id_cliente,
  CASE WHEN list_contains(f.columns, 'date') THEN r."date" END AS "date",
  CASE WHEN list_contains(f.columns, 'product') THEN r.product END AS product,
  CASE WHEN list_contains(f.columns, 'amount') THEN r.amount END AS amount,
  CASE WHEN list_contains(f.columns, 'description') THEN r.description END AS description,
  CASE WHEN list_contains(f.columns, 'fund') THEN r.fund END AS fund,
  CASE WHEN list_contains(f.columns, 'type') THEN r."type" END AS "type",
  CASE WHEN list_contains(f.columns, 'commercial_name') THEN r.commercial_name END AS commercial_name
FROM cut_rows r JOIN cut_files f USING (delivery_id) WHERE r.delivery_id = 4810233269
"""

SCHEMA_DRIFT_SQL = """
SELECT delivery_id, file_name,
  list_filter(['id_cliente', 'date', 'product', 'amount', 'description', 'fund', 'type', 'commercial_name'],
              lambda x: NOT list_contains(columns, x)) AS missing,
  list_filter(columns, lambda x: NOT list_contains(['id_cliente', 'date', 'product', 'amount', 'description',
                                               'fund', 'type', 'commercial_name'], x)) AS extra,
  list_filter(columns, lambda x: list_contains(['id_cliente', 'date', 'product', 'amount', 'description',
                                           'fund', 'type', 'commercial_name'], x))
    <> list_filter(['id_cliente', 'date', 'product', 'amount', 'description', 'fund', 'type', 'commercial_name'],
                   lambda x: list_contains(columns, x)) AS reordered
FROM cut_files
"""

PROFILE_CUTS_SQL = """
SELECT f.delivery_id, f.file_name, CAST(len(f.columns) AS INTEGER) AS column_count,
  (SELECT count(*) FROM cut_rows r WHERE r.delivery_id = f.delivery_id) AS row_count,
  (SELECT count(DISTINCT r.id_cliente) + coalesce(max(CASE WHEN r.id_cliente IS NULL THEN 1 ELSE 0 END), 0)
   FROM cut_rows r WHERE r.delivery_id = f.delivery_id) AS distinct_clients
FROM cut_files f
"""

SKIPPED_DELIVERIES_SQL = MODEL_CTES + """
, skipped AS (
  SELECT f.delivery_id, f.file_name, f.delivered_at, t.delivery_id AS taken_delivery_id
  FROM cut_files f JOIN taken t USING (file_name) WHERE f.delivery_id <> t.delivery_id
), a AS (
  SELECT s.delivery_id AS pair, r.id_cliente, r."date", r.product, r.amount, r.description, r.fund, r."type",
         r.commercial_name, count(*) AS n
  FROM skipped s JOIN cut_rows r ON r.delivery_id = s.delivery_id GROUP BY ALL
), b AS (
  SELECT s.delivery_id AS pair, r.id_cliente, r."date", r.product, r.amount, r.description, r.fund, r."type",
         r.commercial_name, count(*) AS n
  FROM skipped s JOIN cut_rows r ON r.delivery_id = s.taken_delivery_id GROUP BY ALL
), diff AS (
  SELECT coalesce(a.pair, b.pair) AS pair FROM a FULL OUTER JOIN b
    ON a.pair = b.pair
   AND a.id_cliente IS NOT DISTINCT FROM b.id_cliente AND a."date" IS NOT DISTINCT FROM b."date"
   AND a.product IS NOT DISTINCT FROM b.product AND a.amount IS NOT DISTINCT FROM b.amount
   AND a.description IS NOT DISTINCT FROM b.description AND a.fund IS NOT DISTINCT FROM b.fund
   AND a."type" IS NOT DISTINCT FROM b."type" AND a.commercial_name IS NOT DISTINCT FROM b.commercial_name
  WHERE a.n IS DISTINCT FROM b.n
)
SELECT s.*, s.delivery_id IN (SELECT pair FROM diff) AS content_differs FROM skipped s
"""

PENDING_CUTS_SQL = """
WITH folder AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) AS rn
    FROM cut_files WHERE delivered_at < TIMESTAMPTZ '2026-09-26 00:00:00+00') WHERE rn = 1
)
SELECT file_name, delivery_id, delivered_at,
       CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS run_order
FROM folder
WHERE file_name NOT IN (SELECT file_name FROM cut_files WHERE delivered_at < TIMESTAMPTZ '2026-09-20 00:00:00+00')
"""

DATE_PARSE_AUDIT_SQL = MODEL_CTES + """
SELECT raw_date,
  CASE WHEN regexp_matches(raw_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(substr(raw_date, 1, 10), '%Y-%m-%d') AS DATE)
       WHEN regexp_matches(raw_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
         THEN CAST(try_strptime(raw_date, '%d/%m/%Y') AS DATE) END AS movement_date,
  row_count
FROM (SELECT "date" AS raw_date, count(*) AS row_count FROM raw GROUP BY "date") g
"""

AMOUNT_PARSE_AUDIT_SQL = MODEL_CTES + """
SELECT raw_amount,
  CASE WHEN regexp_matches(raw_amount, '^-?[0-9]+(\\.[0-9]+)?$')
         THEN TRY_CAST(round(TRY_CAST(raw_amount AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS amount,
  row_count
FROM (SELECT amount AS raw_amount, count(*) AS row_count FROM raw GROUP BY amount) g
"""

LABEL_NORMALIZATION_AUDIT_SQL = MODEL_CTES + """
SELECT column_name, raw_value,
  CASE column_name
    WHEN 'product' THEN nullif(trim(raw_value, ' '), '')
    WHEN 'fund' THEN lower(nullif(trim(regexp_replace(raw_value, '[ \\t\\n\\v\\f\\r]+', ' ', 'g'), ' '), ''))
    WHEN 'type' THEN CASE WHEN lower(trim(raw_value, ' ')) IN ('entrada', 'in') THEN 'entrada'
                          WHEN lower(trim(raw_value, ' ')) IN ('salida', 'out') THEN 'salida' END
    WHEN 'commercial_name' THEN lower(nullif(trim(raw_value, ' '), ''))
  END AS clean_value,
  row_count
FROM (
  SELECT column_name, raw_value, count(*) AS row_count FROM (
    SELECT 'product' AS column_name, product AS raw_value FROM raw
    UNION ALL SELECT 'fund', fund FROM raw
    UNION ALL SELECT 'type', "type" FROM raw
    UNION ALL SELECT 'commercial_name', commercial_name FROM raw) u
  GROUP BY column_name, raw_value) g
"""

REJECTED_ROWS_SQL = MODEL_CTES + """
SELECT delivery_id, row_no, source_file, id_cliente, "date", product, amount, description, fund, "type",
       commercial_name, 'missing_client' AS reason
FROM raw WHERE nullif(trim(id_cliente, ' '), '') IS NULL
"""

SUPERSEDED_DUPLICATES_SQL = MODEL_CTES + """
SELECT delivery_id, row_no, kept_row_no,
       amount IS NOT DISTINCT FROM kept_amount AND description IS NOT DISTINCT FROM kept_description
       AND commercial_name IS NOT DISTINCT FROM kept_commercial_name AS same_values
FROM (
  SELECT *,
    first_value(row_no) OVER w AS kept_row_no, first_value(amount) OVER w AS kept_amount,
    first_value(description) OVER w AS kept_description, first_value(commercial_name) OVER w AS kept_commercial_name
  FROM cleaned WHERE id_cliente IS NOT NULL
  WINDOW w AS (PARTITION BY delivery_id, id_cliente, movement_date, product, fund, "type" ORDER BY row_no DESC)
) x WHERE row_no <> kept_row_no
"""

KEY_COLLISIONS_SQL = MODEL_CTES + """
SELECT delivery_id, transaction_id, count(*) AS staged_rows, max(row_no) AS kept_row_no
FROM staged GROUP BY delivery_id, transaction_id HAVING count(*) >= 2
"""

COMPARE_TWO_CUTS_SQL = """
WITH side AS (
  SELECT delivery_id, row_no,
    nullif(trim(id_cliente, ' '), '') AS id_cliente,
    CASE WHEN regexp_matches("date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(substr("date", 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches("date", '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
           THEN CAST(try_strptime("date", '%d/%m/%Y') AS DATE) END AS movement_date,
    nullif(trim(product, ' '), '') AS product,
    CASE WHEN regexp_matches(amount, '^-?[0-9]+(\\.[0-9]+)?$')
           THEN TRY_CAST(round(TRY_CAST(amount AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS amount,
    nullif(trim(description, ' '), '') AS description,
    lower(nullif(trim(regexp_replace(fund, '[ \\t\\n\\v\\f\\r]+', ' ', 'g'), ' '), '')) AS fund,
    CASE WHEN lower(trim("type", ' ')) IN ('entrada', 'in') THEN 'entrada'
         WHEN lower(trim("type", ' ')) IN ('salida', 'out') THEN 'salida' END AS "type",
    lower(nullif(trim(commercial_name, ' '), '')) AS commercial_name
  FROM cut_rows WHERE delivery_id IN (4810233437, 4810233605)
), h AS (
  SELECT delivery_id, row_no,
    md5(concat_ws('|', coalesce(id_cliente, '~'), coalesce(CAST(movement_date AS VARCHAR), '~'),
                  coalesce(product, '~'), coalesce(fund, '~'), coalesce("type", '~'))) AS transaction_id,
    md5(concat_ws('|', coalesce(CAST(amount AS VARCHAR), '~'), coalesce(description, '~'),
                  coalesce(commercial_name, '~'))) AS row_hash
  FROM side WHERE id_cliente IS NOT NULL
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id, transaction_id ORDER BY row_no DESC) AS rn
                 FROM h) WHERE rn = 1
), o AS (SELECT transaction_id, row_hash AS old_hash FROM last WHERE delivery_id = 4810233437),
   n AS (SELECT transaction_id, row_hash AS new_hash FROM last WHERE delivery_id = 4810233605)
SELECT coalesce(o.transaction_id, n.transaction_id) AS transaction_id,
  CASE WHEN o.transaction_id IS NULL THEN 'added' WHEN n.transaction_id IS NULL THEN 'removed'
       WHEN o.old_hash <> n.new_hash THEN 'changed' ELSE 'same' END AS status,
  o.old_hash, n.new_hash
FROM o FULL OUTER JOIN n ON o.transaction_id = n.transaction_id
"""

CHECK_NOT_NULL_SQL = MODEL_CTES + """
SELECT 'staging' AS table_name, 'id_cliente' AS column_name, 'error' AS severity,
       count(*) FILTER (WHERE id_cliente IS NULL) AS failures FROM staged
UNION ALL SELECT 'staging', 'amount', 'warn', count(*) FILTER (WHERE amount IS NULL) FROM staged
UNION ALL SELECT 'staging', 'row_hash', 'error', count(*) FILTER (WHERE row_hash IS NULL) FROM staged
UNION ALL SELECT 'current', 'id_cliente', 'error', count(*) FILTER (WHERE id_cliente IS NULL) FROM current_rows
UNION ALL SELECT 'history', 'id_cliente', 'error', count(*) FILTER (WHERE id_cliente IS NULL) FROM labelled
"""

CHECK_ACCEPTED_VALUES_SQL = MODEL_CTES + """
SELECT 'staging' AS table_name, 'type' AS column_name, 'warn' AS severity,
       count(DISTINCT "type") AS failures, count(*) AS bad_rows
FROM staged WHERE "type" IS NOT NULL AND "type" NOT IN ('entrada', 'salida')
UNION ALL
SELECT 'history', 'event_type', 'error', count(DISTINCT event_type), count(*)
FROM labelled WHERE event_type IS NOT NULL AND event_type NOT IN ('new', 'corrected', 'deleted')
"""

CHECK_ZERO_AMOUNT_SQL = MODEL_CTES + """
SELECT delivery_id, row_no, id_cliente, amount, "type" FROM staged WHERE "type" IS NOT NULL AND amount = 0
"""

CHECK_UNIQUE_SQL = MODEL_CTES + """
SELECT transaction_id, count(*) AS occurrences FROM current_rows GROUP BY transaction_id HAVING count(*) > 1
"""

QUALITY_REPORT_SQL = MODEL_CTES + """
, checks AS (
  SELECT 'staging_id_cliente_not_null' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM staged WHERE id_cliente IS NULL) AS failures
  UNION ALL SELECT 'staging_amount_not_null', 'warn', (SELECT count(*) FROM staged WHERE amount IS NULL)
  UNION ALL SELECT 'staging_row_hash_not_null', 'error', (SELECT count(*) FROM staged WHERE row_hash IS NULL)
  UNION ALL SELECT 'current_id_cliente_not_null', 'error',
            (SELECT count(*) FROM current_rows WHERE id_cliente IS NULL)
  UNION ALL SELECT 'history_id_cliente_not_null', 'error', (SELECT count(*) FROM labelled WHERE id_cliente IS NULL)
  UNION ALL SELECT 'staging_type_accepted', 'warn',
            (SELECT count(DISTINCT "type") FROM staged WHERE "type" NOT IN ('entrada', 'salida'))
  UNION ALL SELECT 'history_event_type_accepted', 'error',
            (SELECT count(DISTINCT event_type) FROM labelled WHERE event_type NOT IN ('new', 'corrected', 'deleted'))
  UNION ALL SELECT 'staging_amount_not_zero_when_typed', 'warn',
            (SELECT count(*) FROM staged WHERE "type" IS NOT NULL AND amount = 0)
)
SELECT check_name, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM checks
"""

PUBLISHED_TABLE_COUNTS_SQL = MODEL_CTES + """
SELECT 'current' AS table_name, count(*) AS row_count FROM current_rows
UNION ALL SELECT 'history', count(*) FROM labelled
UNION ALL SELECT 'by_product', count(*) FROM by_product
UNION ALL SELECT 'by_change', count(*) FROM (SELECT DISTINCT delivery_id, source_file, event_type FROM labelled)
"""


def history_of_first_deliveries(k: int) -> str:
    """The version history after only the first ``k`` taken deliveries."""
    limited = MODEL_CTES.replace(
        "FROM cut_rows r JOIN taken t USING (delivery_id)",
        f"FROM cut_rows r JOIN taken t USING (delivery_id) WHERE t.load_seq <= {int(k)}",
    )
    return limited + f"SELECT {_HISTORY_COLUMNS} FROM history"

SNAPSHOT_INTEGRITY_SQL = MODEL_CTES + """
SELECT transaction_id, 'several_open' AS problem, count(*) AS "rows"
FROM history WHERE valid_to IS NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT a.transaction_id, 'overlap', count(DISTINCT a.valid_from)
FROM history a JOIN history b
  ON a.transaction_id = b.transaction_id AND a.valid_from <> b.valid_from
 AND a.valid_from < coalesce(b.valid_to, TIMESTAMPTZ 'infinity')
 AND b.valid_from < coalesce(a.valid_to, TIMESTAMPTZ 'infinity')
GROUP BY a.transaction_id
UNION ALL
SELECT transaction_id, 'empty_interval', count(*) FROM history WHERE valid_to <= valid_from GROUP BY transaction_id
"""

# Every distinct call replayed against the live versions at its time (validity intervals).
_ANSWERS_CTES = MODEL_CTES + """
, calls AS (
  SELECT request_id, any_value(requested_at) AS requested_at, any_value(endpoint) AS endpoint,
         any_value(id_cliente) AS id_cliente, any_value(limit_n) AS limit_n, any_value(offset_n) AS offset_n
  FROM lookup_requests GROUP BY request_id
), tx AS (
  SELECT c.request_id, coalesce(c.limit_n, 100) AS lim, coalesce(c.offset_n, 0) AS off, h.transaction_id,
         row_number() OVER (PARTITION BY c.request_id ORDER BY h.id_cliente, h.transaction_id) AS pos
  FROM calls c JOIN history h
    ON h.valid_from <= c.requested_at AND (h.valid_to IS NULL OR c.requested_at < h.valid_to)
  WHERE c.endpoint = 'transactions' AND coalesce(c.limit_n, 100) >= 0 AND coalesce(c.offset_n, 0) >= 0
), tx_items AS (
  SELECT request_id, count(*) AS n, arg_min(transaction_id, pos) AS first_item, arg_max(transaction_id, pos) AS last_item
  FROM tx WHERE pos > off AND pos <= off + lim GROUP BY request_id
), client_items AS (
  SELECT c.request_id, count(*) AS n, min(h.transaction_id) AS first_item, max(h.transaction_id) AS last_item
  FROM calls c JOIN history h
    ON h.id_cliente = c.id_cliente AND h.valid_from <= c.requested_at
   AND (h.valid_to IS NULL OR c.requested_at < h.valid_to)
  WHERE c.endpoint = 'client' GROUP BY c.request_id
), file_items AS (
  SELECT c.request_id, count(*) AS n, arg_min(t.file_name, t.loaded_at) AS first_item,
         arg_max(t.file_name, t.loaded_at) AS last_item
  FROM calls c JOIN taken t ON t.loaded_at <= c.requested_at WHERE c.endpoint = 'files' GROUP BY c.request_id
), answers AS (
  SELECT c.request_id, c.endpoint, c.requested_at, c.id_cliente,
    coalesce(CASE c.endpoint WHEN 'transactions' THEN x.n WHEN 'client' THEN k.n WHEN 'files' THEN f.n END, 0)
      AS rows_returned,
    CASE c.endpoint WHEN 'transactions' THEN x.first_item WHEN 'client' THEN k.first_item
                    WHEN 'files' THEN f.first_item END AS first_item,
    CASE c.endpoint WHEN 'transactions' THEN x.last_item WHEN 'client' THEN k.last_item
                    WHEN 'files' THEN f.last_item END AS last_item,
    CASE WHEN c.endpoint = 'transactions' AND (coalesce(c.limit_n, 100) < 0 OR coalesce(c.offset_n, 0) < 0)
           THEN 'invalid'
         WHEN c.endpoint = 'client' AND k.n IS NULL THEN 'not_found' ELSE 'ok' END AS outcome
  FROM calls c
  LEFT JOIN tx_items x USING (request_id)
  LEFT JOIN client_items k USING (request_id)
  LEFT JOIN file_items f USING (request_id)
)
"""

LOOKUP_ANSWERS_SQL = _ANSWERS_CTES + """
SELECT request_id, endpoint, requested_at, rows_returned, first_item, last_item, outcome FROM answers
"""

LOOKUP_OUTCOMES_SQL = _ANSWERS_CTES + """
SELECT endpoint, outcome, count(DISTINCT request_id) AS calls, CAST(sum(rows_returned) AS BIGINT) AS rows_served,
       count(*) FILTER (WHERE endpoint = 'client' AND trim(id_cliente, ' ') = 'CLI000417') AS hot_calls
FROM answers GROUP BY endpoint, outcome
"""

PARTIAL_EXTRACT_ALERTS_SQL = MODEL_CTES + """
, per_client AS (
  SELECT delivery_id, id_cliente,
         max(CASE WHEN change <> 'new' THEN 1 ELSE 0 END) AS was_live,
         max(CASE WHEN change <> 'deleted' THEN 1 ELSE 0 END) AS is_live,
         count(*) FILTER (WHERE change <> 'new') AS live_before,
         count(*) FILTER (WHERE change = 'deleted') AS deleted
  FROM changes GROUP BY delivery_id, id_cliente
), per_cut AS (
  SELECT p.delivery_id, b.file_name AS source_file, b.batch_no,
         CAST(sum(p.live_before) AS BIGINT) AS live_before, CAST(sum(p.deleted) AS BIGINT) AS deleted_count,
         CAST(sum(p.was_live) AS BIGINT) AS clients_before,
         count(*) FILTER (WHERE p.was_live = 1 AND p.is_live = 0) AS clients_omitted
  FROM per_client p JOIN batches b USING (delivery_id)
  GROUP BY p.delivery_id, b.file_name, b.batch_no
)
SELECT delivery_id, source_file, live_before, deleted_count,
       CASE WHEN live_before > 0 THEN deleted_count / live_before ELSE 0.0 END AS deleted_share,
       clients_before, clients_omitted,
       CASE WHEN clients_before > 0 THEN clients_omitted / clients_before ELSE 0.0 END AS omitted_client_share,
       (CASE WHEN live_before > 0 THEN deleted_count / live_before ELSE 0.0 END) > 0.2
         OR (CASE WHEN clients_before > 0 THEN clients_omitted / clients_before ELSE 0.0 END) > 0.2
         AS suspected_partial
FROM per_cut ORDER BY batch_no
"""


def _model_over(taken: str) -> str:
    """The model's expressions over other deliveries than the loader would take."""
    return MODEL_CTES.replace(_TAKEN, taken)


def history_of_deliveries(ids: list[int]) -> str:
    """The history of these deliveries alone, in arrival order, whatever their file names."""
    return _model_over(f"""
  SELECT delivery_id, file_name, cut_date, delivered_at AS loaded_at, columns,
         row_number() OVER (ORDER BY delivered_at, file_name) AS load_seq
  FROM cut_files WHERE delivery_id IN ({', '.join(map(str, ids))})
""") + f"SELECT {_HISTORY_COLUMNS} FROM history"


# What each delivery, taken or not, would show as its live transactions.
STAGED_BY_DELIVERY_SQL = _model_over("""
  SELECT delivery_id, file_name, cut_date, delivered_at AS loaded_at, columns,
         row_number() OVER (ORDER BY delivered_at, file_name) AS load_seq
  FROM cut_files
""") + "SELECT delivery_id, transaction_id, row_hash FROM tracked"


def repaired_history(withdrawn: int, replaced: int, resend: int) -> str:
    """The history without one delivery, and with another one's resend in its place."""
    return _model_over(f"""
  SELECT coalesce(s.delivery_id, t.delivery_id) AS delivery_id, t.file_name, t.cut_date, t.loaded_at,
         coalesce(s.columns, t.columns) AS columns, t.load_seq
  FROM ({_TAKEN}) t
  LEFT JOIN cut_files s ON t.delivery_id = {replaced} AND s.delivery_id = {resend}
  WHERE t.delivery_id <> {withdrawn}
""") + f"SELECT {_HISTORY_COLUMNS} FROM history"


REPAIRED_HISTORY_SQL = repaired_history(4810233773, 4810233185, 4810234025)

#: The history after the first nine taken deliveries.
RESTORED_HISTORY_SQL = history_of_first_deliveries(9)

# A run at noon of each day takes the new file names, each with its latest content.
DAILY_RUNS_SQL = _model_over("""
  SELECT delivery_id, file_name, cut_date, run_at + to_seconds(row_number() OVER (ORDER BY run_at, file_name)) AS loaded_at,
         columns, row_number() OVER (ORDER BY run_at, file_name) AS load_seq
  FROM (
    SELECT f.*, r.run_at, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) AS rn
    FROM (SELECT *, min(delivered_at) OVER (PARTITION BY file_name) AS first_at FROM cut_files) f
    JOIN (SELECT unnest(generate_series(TIMESTAMPTZ '2026-09-15 12:00:00+00', TIMESTAMPTZ '2026-09-27 12:00:00+00', INTERVAL 1 DAY)) AS run_at) r
      ON r.run_at > f.first_at AND r.run_at <= f.first_at + INTERVAL 1 DAY AND f.delivered_at < r.run_at
  ) WHERE rn = 1
""") + """,
runs AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-09-15 12:00:00+00', TIMESTAMPTZ '2026-09-27 12:00:00+00', INTERVAL 1 DAY)) AS run_at
)
SELECT run_at,
  (SELECT count(*) FROM taken WHERE loaded_at > run_at AND loaded_at < run_at + INTERVAL 1 HOUR) AS files_loaded,
  (SELECT count(*) FROM raw WHERE loaded_at > run_at AND loaded_at < run_at + INTERVAL 1 HOUR) AS raw_rows_added,
  (SELECT count(*) FROM history WHERE valid_from > run_at AND valid_from < run_at + INTERVAL 1 HOUR) AS versions_opened,
  (SELECT count(*) FROM history WHERE valid_to > run_at AND valid_to < run_at + INTERVAL 1 HOUR) AS versions_closed,
  (SELECT count(*) FROM history WHERE valid_from < run_at + INTERVAL 1 HOUR AND (valid_to IS NULL OR valid_to > run_at + INTERVAL 1 HOUR))
    AS live_transactions
FROM runs
"""

# Each file name once, with its latest content, in the order of names.
FOLDER_HISTORY_SQL = _model_over("""
  SELECT delivery_id, file_name, cut_date, columns, row_number() OVER (ORDER BY file_name) AS load_seq,
         TIMESTAMPTZ '2026-09-27 00:00:00+00' + to_seconds(row_number() OVER (ORDER BY file_name)) AS loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) AS rn FROM cut_files)
  WHERE rn = 1
""") + """
SELECT h.transaction_id, h.id_cliente, h.movement_date, h.product, h.amount, h.description, h.fund, h."type", h.commercial_name,
       h.row_hash, h.source_file, t.file_name AS closed_by
FROM history h LEFT JOIN taken t ON t.loaded_at = h.valid_to
"""

CLIENT_INDEX_SQL = MODEL_CTES + """
SELECT id_cliente, count(*) AS transaction_count, min(position) AS first_position, max(position) AS last_position
FROM (SELECT id_cliente, row_number() OVER (ORDER BY id_cliente, transaction_id) AS position FROM current_rows)
GROUP BY id_cliente
"""

LATE_CUT_IMPACT_SQL = MODEL_CTES + """,
late AS (
  SELECT l.batch_no, l.delivery_id,
    (SELECT n.batch_no FROM batches n WHERE n.batch_no < l.batch_no ORDER BY n.cut_date DESC, n.batch_no DESC LIMIT 1) AS newest_no
  FROM batches l WHERE l.cut_date < (SELECT max(n.cut_date) FROM batches n WHERE n.batch_no < l.batch_no)
),
compared AS (
  SELECT c.delivery_id, c.transaction_id, c.id_cliente, n.delivery_id AS newest_delivery_id,
    CASE WHEN c.change = 'deleted' AND held.row_hash IS NOT NULL THEN 'deleted'
         WHEN c.change = 'corrected' AND held.row_hash <> own.row_hash THEN 'reverted'
         WHEN c.change = 'new' AND held.row_hash IS NULL THEN 'revived' END AS impact
  FROM changes c JOIN late l USING (batch_no) JOIN batches n ON n.batch_no = l.newest_no
  LEFT JOIN numbered held ON held.batch_no = l.newest_no AND held.transaction_id = c.transaction_id
  LEFT JOIN numbered own ON own.batch_no = l.batch_no AND own.transaction_id = c.transaction_id
)
SELECT delivery_id, transaction_id, impact, id_cliente, newest_delivery_id FROM compared WHERE impact IS NOT NULL
"""

REKEYED_TRANSACTIONS_SQL = MODEL_CTES + """,
gone AS (
  SELECT t.delivery_id, h.* EXCLUDE (delivery_id) FROM tombstones t
  JOIN history h ON h.transaction_id = t.transaction_id AND h.valid_to = t.valid_from
),
came AS (
  SELECT h.* FROM history h JOIN changes c
    ON c.delivery_id = h.delivery_id AND c.transaction_id = h.transaction_id AND c.change = 'new'
)
SELECT o.delivery_id, o.transaction_id AS old_transaction_id, n.transaction_id AS new_transaction_id, o.id_cliente, n.amount,
  [c FOR c IN [CASE WHEN o.movement_date IS DISTINCT FROM n.movement_date THEN 'movement_date' END,
               CASE WHEN o.product IS DISTINCT FROM n.product THEN 'product' END,
               CASE WHEN o.fund IS DISTINCT FROM n.fund THEN 'fund' END,
               CASE WHEN o."type" IS DISTINCT FROM n."type" THEN 'type' END] IF c IS NOT NULL] AS changed_columns
FROM gone o JOIN came n USING (delivery_id, id_cliente, row_hash)
WHERE 1 = (SELECT count(*) FROM gone r WHERE r.delivery_id = o.delivery_id AND r.id_cliente = o.id_cliente AND r.row_hash = o.row_hash)
  AND 1 = (SELECT count(*) FROM came r WHERE r.delivery_id = o.delivery_id AND r.id_cliente = o.id_cliente AND r.row_hash = o.row_hash)
"""

RESTATED_STATEMENTS_SQL = MODEL_CTES + """,
states AS (
  SELECT 'issued' AS state, * FROM history
  WHERE valid_from <= TIMESTAMPTZ '2026-09-20 00:00:00+00' AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-09-20 00:00:00+00')
  UNION ALL SELECT 'current', * FROM history WHERE valid_to IS NULL
),
sums AS (
  SELECT id_cliente, CAST(date_trunc('month', movement_date) AS DATE) AS month,
    CAST(coalesce(sum(amount) FILTER (state = 'issued' AND "type" = 'entrada'), 0) AS DECIMAL(28,2)) AS issued_inflow,
    CAST(coalesce(sum(amount) FILTER (state = 'issued' AND "type" = 'salida'), 0) AS DECIMAL(28,2)) AS issued_outflow,
    CAST(coalesce(sum(amount) FILTER (state = 'current' AND "type" = 'entrada'), 0) AS DECIMAL(28,2)) AS current_inflow,
    CAST(coalesce(sum(amount) FILTER (state = 'current' AND "type" = 'salida'), 0) AS DECIMAL(28,2)) AS current_outflow
  FROM states WHERE movement_date < DATE '2026-09-01' GROUP BY ALL
)
SELECT * FROM sums WHERE issued_inflow <> current_inflow OR issued_outflow <> current_outflow
"""

CLIENT_HISTORY_DIFF_SQL = MODEL_CTES + """,
events AS (
  SELECT h.transaction_id, h.delivery_id, 'opened' AS change, h.valid_from AS changed_at, h.* EXCLUDE (transaction_id, delivery_id)
  FROM history h
  UNION ALL
  SELECT h.transaction_id, t.delivery_id,
         CASE WHEN EXISTS (SELECT 1 FROM history n WHERE n.transaction_id = h.transaction_id AND n.valid_from = h.valid_to)
              THEN 'closed' ELSE 'deleted' END, h.valid_to, h.* EXCLUDE (transaction_id, delivery_id)
  FROM history h JOIN taken t ON t.loaded_at = h.valid_to
)
SELECT transaction_id, delivery_id, change, changed_at, movement_date, product, amount, description, fund, "type", commercial_name
FROM events
WHERE id_cliente = 'CLI000417' AND changed_at > TIMESTAMPTZ '2026-09-20 00:00:00+00' AND changed_at <= TIMESTAMPTZ '2026-09-25 00:00:00+00'
"""

CLIENT_STATEMENTS_SQL = MODEL_CTES + """,
lines AS (
  SELECT transaction_id, id_cliente, CAST(date_trunc('month', movement_date) AS DATE) AS month, movement_date,
    CAST(coalesce(CASE "type" WHEN 'entrada' THEN amount WHEN 'salida' THEN -amount END, 0) AS DECIMAL(18,2)) AS movement
  FROM current_rows WHERE movement_date IS NOT NULL
)
SELECT transaction_id, id_cliente, month, row_number() OVER (PARTITION BY id_cliente, month ORDER BY movement_date, transaction_id) AS line_no,
  movement_date, movement,
  CAST(coalesce(sum(movement) OVER (PARTITION BY id_cliente ORDER BY month
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS DECIMAL(28,2)) AS opening_balance,
  CAST(sum(movement) OVER (PARTITION BY id_cliente ORDER BY movement_date, transaction_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS balance
FROM lines
"""

# The state after each cut is summed anew from the versions live then.
NET_FLOW_REVISIONS_SQL = MODEL_CTES + """,
flows AS (
  SELECT b.batch_no, transaction_id, CAST(date_trunc('month', movement_date) AS DATE) AS month, product,
    coalesce(CASE "type" WHEN 'entrada' THEN amount WHEN 'salida' THEN -amount END, 0) AS flow
  FROM history h JOIN batches b ON h.valid_from <= b.loaded_at AND (h.valid_to IS NULL OR b.loaded_at < h.valid_to)
  WHERE movement_date IS NOT NULL
),
moves AS (
  SELECT batch_no, month, product, flow AS after_flow, 0 AS before_flow, transaction_id FROM flows
  UNION ALL
  SELECT batch_no + 1, month, product, 0, flow, transaction_id FROM flows
)
SELECT b.delivery_id, m.month, m.product, CAST(sum(m.after_flow) AS DECIMAL(28,2)) AS net_flow,
  CAST(coalesce(sum(m.after_flow - m.before_flow) FILTER (c.change = 'new'), 0) AS DECIMAL(28,2)) AS from_new,
  CAST(coalesce(sum(m.after_flow - m.before_flow) FILTER (c.change = 'corrected'), 0) AS DECIMAL(28,2)) AS from_corrected,
  CAST(coalesce(sum(m.after_flow - m.before_flow) FILTER (c.change = 'deleted'), 0) AS DECIMAL(28,2)) AS from_deleted
FROM moves m JOIN batches b USING (batch_no) JOIN changes c ON c.batch_no = m.batch_no AND c.transaction_id = m.transaction_id
GROUP BY b.delivery_id, m.month, m.product
"""

MISANSWERED_CALLS_SQL = f"""
WITH given AS ({VERSION_HISTORY_SQL}), repaired AS ({REPAIRED_HISTORY_SQL}),
calls AS (
  SELECT DISTINCT request_id, requested_at, id_cliente FROM lookup_requests WHERE endpoint = 'client' AND http_status < 500
),
shown AS (
  SELECT request_id, transaction_id, row_hash FROM calls JOIN given h USING (id_cliente)
  WHERE valid_from <= requested_at AND (valid_to IS NULL OR requested_at < valid_to)
),
due AS (
  SELECT request_id, transaction_id, row_hash FROM calls JOIN repaired h USING (id_cliente)
  WHERE valid_from <= requested_at AND (valid_to IS NULL OR requested_at < valid_to)
),
compared AS (
  SELECT request_id, count(*) FILTER (s.row_hash IS NULL) AS missing, count(*) FILTER (d.row_hash IS NULL) AS extra,
         count(*) FILTER (s.row_hash <> d.row_hash) AS changed
  FROM shown s FULL OUTER JOIN due d USING (request_id, transaction_id) GROUP BY request_id
)
SELECT request_id, requested_at, id_cliente, missing, extra, changed FROM compared JOIN calls USING (request_id)
WHERE missing + extra + changed > 0
"""


def _key_audit(*key: str) -> str:
    columns = ", ".join(f'"{c}"' for c in key)
    same = " AND ".join(f'n."{c}" IS NOT DISTINCT FROM k."{c}"' for c in key)
    return f"""
SELECT '{",".join(key)}' AS key_columns, (SELECT count(*) FROM whole) - (SELECT count(*) FROM (SELECT DISTINCT batch_no, {columns} FROM whole)) AS merged_rows,
  (SELECT count(*) FROM (SELECT DISTINCT batch_no, {columns} FROM whole) k
   WHERE k.batch_no < (SELECT max(batch_no) FROM batches)
     AND NOT EXISTS (SELECT 1 FROM whole n WHERE n.batch_no = k.batch_no + 1 AND {same})) AS lost_keys
"""


IDENTITY_KEY_AUDIT_SQL = MODEL_CTES + f""",
whole AS (SELECT DISTINCT batch_no, {_BUSINESS} FROM cleaned JOIN batches USING (delivery_id) WHERE id_cliente IS NOT NULL)
""" + " UNION ALL ".join([
    _key_audit("id_cliente", "movement_date", "product", "fund", "type"),
    _key_audit("movement_date", "product", "fund", "type"),
    _key_audit("id_cliente", "product", "fund", "type"),
    _key_audit("id_cliente", "movement_date", "fund", "type"),
    _key_audit("id_cliente", "movement_date", "product", "type"),
    _key_audit("id_cliente", "movement_date", "product", "fund"),
    _key_audit("id_cliente", "movement_date", "product", "fund", "type", "amount"),
    _key_audit("id_cliente", "movement_date", "product", "fund", "type", "description"),
    _key_audit("id_cliente", "movement_date", "product", "fund", "type", "commercial_name"),
])

"""Reference SQL (DuckDB) for the header and request jobs."""

from __future__ import annotations

from tabsight.functions.cells import DECIMAL_LITERAL, INTEGER_LITERAL
from tabsight.functions.cells_sql import blank, norm, sentiment_cte, trim
from tabsight.sources.csv_records import NUMERIC_ROLES, ROLE_KEYWORDS

# The field pattern of csv_records without possessive quantifiers (RE2 has none).
_FIELD = '("[^"]*(?:""[^"]*)*"|[^,]*),'

_roles = ", ".join(f"('{role}', {i}, [{', '.join(repr(k) for k in kws)}])" for i, (role, kws) in enumerate(ROLE_KEYWORDS))

HEADER_ROLE_BINDINGS_SQL = f"""
WITH fields AS (
  SELECT upload_id, unnest(regexp_extract_all(header || ',', '{_FIELD}', 1)) AS raw,
         generate_subscripts(regexp_extract_all(header || ',', '{_FIELD}', 1), 1) AS column_index
  FROM uploads),
cols AS (
  SELECT upload_id, CAST(column_index AS INTEGER) AS column_index,
         CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
              THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END AS column_name
  FROM fields),
roles(role, pos, keywords) AS (VALUES {_roles}),
cand AS (
  SELECT c.*, r.role FROM cols c, roles r
  WHERE len(list_filter(r.keywords, lambda k: contains(regexp_replace(lower({trim('c.column_name')}), '[^a-z0-9]+', '_', 'g'), k))) > 0)
SELECT upload_id, role, min(column_index) AS column_index, arg_min(column_name, column_index) AS column_name
FROM cand GROUP BY 1, 2"""

SCORE_TEXT_REQUESTS_SQL = f"""
WITH reqs AS (SELECT request_id, body FROM api_requests WHERE route = '/analyze-text'),
parsed AS (
  SELECT request_id, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj FROM reqs),
checked AS (
  SELECT request_id,
         CASE WHEN obj IS NULL OR json_keys(obj) = [] OR NOT list_contains(json_keys(obj), 'text') THEN 'missing_text'
              WHEN json_type(obj, '$.text') <> 'VARCHAR'
                OR {norm("json_extract_string(obj, '$.text')")} = '' THEN 'invalid_text' END AS reason,
         json_extract_string(obj, '$.text') AS content
  FROM parsed),
feedback AS (SELECT request_id AS feedback_id, 0 AS upload_id, lower({norm('content')}) AS content, reason FROM checked),
{sentiment_cte('feedback')}
SELECT feedback_id AS request_id, CAST(CASE WHEN reason IS NULL THEN 200 ELSE 400 END AS INTEGER) AS status, reason,
       CASE WHEN reason IS NULL THEN CASE WHEN net < 0 THEN 'NEGATIVE' ELSE 'POSITIVE' END END AS sentiment,
       CASE WHEN reason IS NULL THEN 1.0 / (1.0 + exp(-abs(net))) END AS confidence
FROM scored"""

_ANALYZE_CTE = """
reqs AS (SELECT request_id, upload_id, body FROM api_requests WHERE route = '/analyze'),
parsed AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj FROM reqs),
checked AS (
  SELECT *,
         CASE WHEN obj IS NULL OR json_keys(obj) = [] OR NOT list_contains(json_keys(obj), 'data') THEN 'missing_data'
              WHEN json_type(obj, '$.data') <> 'ARRAY' OR json_array_length(obj, '$.data') = 0
                THEN 'data_not_nonempty_array' END AS reason
  FROM parsed),
arrays AS (SELECT request_id, json_extract(obj, '$.data[*]') AS arr FROM checked WHERE reason IS NULL),
elems AS (SELECT request_id, unnest(generate_series(0, len(arr) - 1)) AS record_index, unnest(arr) AS e FROM arrays),
objs AS (SELECT * FROM elems WHERE json_type(e) = 'OBJECT'),
keys AS (SELECT DISTINCT request_id, unnest(json_keys(e)) AS key FROM objs)"""

VALIDATE_ANALYZE_REQUESTS_SQL = f"""
WITH {_ANALYZE_CTE},
nk AS (SELECT request_id, count(*) AS n FROM keys GROUP BY 1)
SELECT request_id, upload_id, CAST(CASE WHEN reason IS NULL THEN 200 ELSE 400 END AS INTEGER) AS status, reason,
       CASE WHEN reason IS NULL THEN CAST(json_array_length(obj, '$.data') AS BIGINT) END AS n_records,
       CASE WHEN reason IS NULL THEN CAST(coalesce(nk.n, 0) AS BIGINT) END AS n_columns
FROM checked LEFT JOIN nk USING (request_id)"""

JSON_RECORDS_SCAN_SQL = f"""
WITH {_ANALYZE_CTE},
cells AS (
  SELECT o.request_id, CAST(o.record_index AS INTEGER) AS record_index, k.key,
         CAST(o.e AS MAP(VARCHAR, JSON))[k.key] AS v
  FROM objs o JOIN keys k USING (request_id))
SELECT request_id, record_index, key,
       CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN NULL WHEN json_type(v) = 'VARCHAR' THEN v ->> '$'
            ELSE CAST(v AS VARCHAR) END AS value
FROM cells"""


def _fields(body: str) -> str:
    raw = f"regexp_extract_all({body} || ',', '{_FIELD}', 1)"
    return (f"list_transform({raw}, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
            f"THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)")


_RAW_CELLS_CTE = f"""
recs AS (SELECT DISTINCT upload_id, line_no, regexp_replace(body, '\\r$', '') AS body FROM csv_lines),
kept AS (SELECT upload_id, line_no, {_fields('body')} AS f FROM recs WHERE NOT ({blank('body')})),
hdr AS (SELECT upload_id, arg_min(f, line_no) AS header, min(line_no) AS hline FROM kept GROUP BY 1),
data AS (SELECT k.upload_id, k.line_no, k.f, h.header FROM kept k JOIN hdr h USING (upload_id) WHERE k.line_no > h.hline),
cells AS (
  SELECT upload_id, line_no, CAST(unnest(generate_series(1, len(header))) AS INTEGER) AS column_index,
         unnest(header) AS name, f FROM data),
raw_cells AS (
  SELECT upload_id, line_no, column_index, {trim('name')} AS column_name,
         nullif({trim('f[column_index]')}, '') AS value FROM cells)"""

CSV_SCAN_RAW_SQL = f"""
WITH {_RAW_CELLS_CTE}
SELECT upload_id, line_no, column_index, column_name, value FROM raw_cells"""

DETECT_COLUMN_ROLES_SQL = f"""
WITH {_RAW_CELLS_CTE},
cols AS (
  SELECT upload_id, column_index, column_name,
         bool_and(value IS NULL OR regexp_full_match(value, '{DECIMAL_LITERAL}')) AS plain
  FROM raw_cells GROUP BY 1, 2, 3),
roles(role, pos, keywords) AS (VALUES {_roles}),
cand AS (
  SELECT c.*, r.role FROM cols c, roles r
  WHERE len(list_filter(r.keywords, lambda k: contains(regexp_replace(lower({trim('c.column_name')}), '[^a-z0-9]+', '_', 'g'), k))) > 0
    AND (c.plain OR r.role NOT IN ({', '.join(repr(r) for r in sorted(NUMERIC_ROLES))})))
SELECT upload_id, role, min(column_index) AS column_index, arg_min(column_name, column_index) AS column_name
FROM cand GROUP BY 1, 2"""

CSV_SCAN_SQL = f"""
WITH recs AS (SELECT DISTINCT upload_id, line_no, regexp_replace(body, '\\r$', '') AS body FROM csv_lines),
ups AS (SELECT DISTINCT upload_id FROM recs),
kept AS (SELECT upload_id, line_no, {_fields('body')} AS f FROM recs WHERE NOT ({blank('body')})),
hdr AS (SELECT upload_id, arg_min(f, line_no) AS header, min(line_no) AS hline FROM kept GROUP BY 1),
data AS (SELECT k.upload_id, k.line_no, k.f, len(h.header) AS n_columns
         FROM kept k JOIN hdr h USING (upload_id) WHERE k.line_no > h.hline),
per AS (SELECT upload_id, count(*) AS n_rows, bool_or(len(f) > n_columns) AS over FROM data GROUP BY 1),
cells AS (SELECT upload_id, n_columns, unnest(generate_series(1, len(f))) AS pos, unnest(f) AS field FROM data),
ct AS (
  SELECT upload_id, pos,
         CASE WHEN bool_and(regexp_full_match(field, '{INTEGER_LITERAL}')) THEN 'BIGINT'
              WHEN bool_and(regexp_full_match(field, '{DECIMAL_LITERAL}')) THEN 'DOUBLE' ELSE 'STRING' END AS t
  FROM cells WHERE pos <= n_columns AND field <> '' GROUP BY 1, 2),
slots AS (SELECT upload_id, unnest(generate_series(1, len(header))) AS pos FROM hdr),
types AS (SELECT s.upload_id, list(coalesce(ct.t, 'STRING') ORDER BY s.pos) AS column_types
          FROM slots s LEFT JOIN ct USING (upload_id, pos) GROUP BY 1),
j AS (SELECT u.upload_id, h.header, CAST(len(h.header) AS INTEGER) AS n_columns, p.n_rows, coalesce(p.over, false) AS over,
             t.column_types
      FROM ups u LEFT JOIN hdr h USING (upload_id) LEFT JOIN per p USING (upload_id) LEFT JOIN types t USING (upload_id))
SELECT upload_id, CASE WHEN header IS NULL OR over THEN 'error' ELSE 'ok' END AS status, n_columns,
       CASE WHEN header IS NULL OR over THEN NULL ELSE coalesce(n_rows, 0) END AS n_rows,
       CASE WHEN header IS NULL OR over THEN NULL ELSE column_types END AS column_types
FROM j"""

"""Expected results of the jobs, stated in DuckDB SQL, for checking them on small data.

Each constant states, over the input tables registered as views under their
own names, what one job returns. They are an independent second
implementation used by the tests, not part of any job.
"""

# Master-table transactions: rows repeating a non-null txn_id count once, keeping
# the row that sorts first by (event_time, user, amount, source), nulls first.
# ``where`` selects archive rows before repeats are counted.
def archive_txns_cte(where: str = "true") -> str:
    return f"""
archive_txns AS (
  SELECT txn_id, event_time, "user", amount, source FROM (
    SELECT *, row_number() OVER (
      PARTITION BY txn_id
      ORDER BY event_time ASC NULLS FIRST, "user" ASC NULLS FIRST, amount ASC NULLS FIRST, source ASC NULLS FIRST
    ) AS rn FROM txn_archive WHERE {where}
  ) WHERE txn_id IS NULL OR rn = 1
)"""


ARCHIVE_TXNS = archive_txns_cte()

# Topic records decoded field by field, one per distinct record.
DECODED = """
recs AS (
  SELECT topic, "partition", "offset", "timestamp", value FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM payment_messages
  ) WHERE rn = 1
),
texts AS (SELECT *, try(decode(value)) AS txt FROM recs),
docs AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND coalesce(try(json_valid(txt)), false) THEN txt END AS doc FROM texts
),
objs AS (SELECT *, CASE WHEN doc IS NOT NULL AND json_type(doc) = 'OBJECT' THEN doc END AS obj FROM docs),
typed AS (
  SELECT *, json_type(obj, '$.user') AS user_t, json_type(obj, '$.amount') AS amount_t,
         json_type(obj, '$.source') AS source_t,
         CASE WHEN json_type(obj, '$.amount') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(obj, '$.amount') AS BIGINT) END AS amount_int
  FROM objs
),
decoded AS (
  SELECT topic, "partition", "offset", value, obj, user_t, amount_t, source_t,
    topic || ':' || "partition" || ':' || lpad(CAST("offset" AS VARCHAR), 12, '0') AS txn_id,
    "timestamp" AS event_time,
    CASE WHEN user_t = 'VARCHAR' THEN json_extract_string(obj, '$.user')
         WHEN user_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.user') AS VARCHAR) END AS "user",
    amount_int AS amount,
    CASE WHEN source_t = 'VARCHAR' THEN json_extract_string(obj, '$.source')
         WHEN source_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.source') AS VARCHAR) END AS source,
    (value IS NOT NULL AND octet_length(value) > 0 AND obj IS NULL)
      OR (obj IS NOT NULL AND amount_t IS NOT NULL AND amount_t <> 'NULL' AND amount_int IS NULL) AS malformed,
    CASE WHEN doc IS NULL THEN 'unparseable'
         WHEN obj IS NULL THEN 'not_object'
         WHEN amount_t IN ('VARCHAR', 'ARRAY', 'OBJECT') THEN 'bad_amount' END AS reason,
    CASE WHEN amount_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.amount') AS DOUBLE) END AS amount_number
  FROM typed
),
judged AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN 'SKIPPED' WHEN amount_number > 500 THEN 'FRAUD' ELSE 'OK' END AS verdict
  FROM decoded
)"""

# Receiver posts whose body is a JSON object, with the fields it reads.
POSTS = """
post_docs AS (
  SELECT post_id, received_at,
         CASE WHEN coalesce(try(json_valid(body)), false) AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM alert_posts
),
posts AS (
  SELECT post_id, received_at,
    CASE WHEN json_type(obj, '$.txn_id') = 'VARCHAR' THEN json_extract_string(obj, '$.txn_id') END AS txn_id,
    CASE WHEN json_type(obj, '$.user') = 'VARCHAR' THEN json_extract_string(obj, '$.user')
         WHEN json_type(obj, '$.user') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.user') AS VARCHAR) END AS "user",
    CASE WHEN json_type(obj, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(obj, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN json_type(obj, '$.type') = 'VARCHAR' THEN json_extract_string(obj, '$.type') END AS type
  FROM post_docs WHERE obj IS NOT NULL
),
kept_posts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at, post_id) AS rn FROM posts
  ) WHERE txn_id IS NULL OR rn = 1
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def percent_text_sql(numerator: str, denominator: str) -> str:
    """One-decimal percentage, rounded half up in integer arithmetic; '0%' when the numerator is 0."""
    tenths = f"((2000 * ({numerator}) + ({denominator})) // (2 * ({denominator})))"
    return (
        f"CASE WHEN ({numerator}) = 0 THEN '0%' WHEN ({denominator}) = 0 THEN NULL "
        f"ELSE CAST({tenths} // 10 AS VARCHAR) || '.' || CAST({tenths} % 10 AS VARCHAR) || '%' END"
    )


def utc_date_sql(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"

"""Streaming jobs over the contract topic stored under ``source_dir``.

Each job subscribes to the topic as a stream, runs until every available
message is consumed (``availableNow``), and returns the sink's content read
back. Against Kafka the same functions in ``ingest`` and ``stateful`` run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.plans import sql
from rentlake.plans.current import current_rentals
from rentlake.sinks.scratch import scratch_dir
from rentlake.sources.messages import as_glob, read_messages
from rentlake.sources.tables import RawTables
from rentlake.specs import BUSINESS_END_DATE, RISK_TERM
from rentlake.streaming import ingest, messages as msg, repeats, replay, stateful
from rentlake.streaming.decode import DECODED_COLUMNS, decode_contracts as _decode
from rentlake.streaming.exposure import customer_exposure, risk_exposure

#: From when on messages are replayed by default.
REPLAY_SINCE = datetime(2022, 6, 1, tzinfo=timezone.utc)


def topic_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_messages(spark, as_glob(RawTables(spark, source_dir).path("contratos_stream")))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def decode_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message decoded into the four contract columns (batch read; the
    same projection serves the stream)."""
    return _decode(RawTables(spark, source_dir).contratos_stream())


def _changelog_job(spark, source_dir, label, build, keys, schema, large_state=False) -> DataFrame:
    root = scratch_dir(spark, label)
    agg = build(topic_stream(spark, source_dir))
    _run(stateful.start_changelog(agg, f"{root}/table", f"{root}/checkpoint", available_now=True, large_state=large_state))
    return stateful.read_changelog(spark, f"{root}/table", keys, schema)


def daily_risk_counts(spark: SparkSession, source_dir: str, term: str = RISK_TERM) -> DataFrame:
    """Streaming count of risk messages per registration day."""
    return _changelog_job(spark, source_dir, "stream-daily-risk",
                          lambda m: stateful.daily_risk_counts(m, term), ["DATACADASTRO"],
                          "DATACADASTRO date, TOTAL bigint")


def stream_contracts_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming totals per UTC arrival day: all, decodable and risk messages."""
    return _changelog_job(spark, source_dir, "stream-per-day", stateful.contracts_per_arrival_day,
                          ["day"], "day date, messages bigint, decoded bigint, risk bigint")


def stream_hourly_contract_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming message and risk counts per one-hour window."""
    return _changelog_job(spark, source_dir, "stream-hourly", stateful.hourly_contract_counts,
                          ["window_start"], "window_start timestamp, messages bigint, risk bigint")


def stream_contracts_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per contract number from its earliest message. The stream keeps
    track of where these lie; their texts are read from the topic at the end."""
    places = _changelog_job(
        spark, source_dir, "stream-dedup", stateful.earliest_per_contract, ["IDCONTRATO"],
        "IDCONTRATO string, partition int, offset bigint", large_state=True)
    return (stateful.messages_at(places, RawTables(spark, source_dir).contratos_stream())
            .select("IDCONTRATO", "IDCLIENTE", "DATACADASTRO", "CONTRATO", "partition", "offset"))


def stream_risk_alerts(spark: SparkSession, source_dir: str, term: str = RISK_TERM) -> DataFrame:
    """An alert row per risk message, appended to a Parquet sink."""
    root = scratch_dir(spark, "stream-alerts")
    rows = stateful.risk_alerts(topic_stream(spark, source_dir), term)
    _run(stateful.start_append(rows, f"{root}/alerts", f"{root}/checkpoint", available_now=True))
    return spark.read.schema(rows.schema).parquet(f"{root}/alerts")


def stream_risk_exposure(spark: SparkSession, source_dir: str, term: str = RISK_TERM) -> DataFrame:
    """A row per risk message with its customer's open rentals, past rentals and
    revenue, appended to a Parquet sink. The customers' figures are stored once
    before the stream starts, not worked out again for each batch."""
    root = scratch_dir(spark, "stream-exposure")
    figures = customer_exposure(current_rentals(spark, source_dir), RawTables(spark, source_dir).clientes())
    figures.write.parquet(f"{root}/customers")
    rows = risk_exposure(topic_stream(spark, source_dir), spark.read.parquet(f"{root}/customers"), term)
    _run(stateful.start_append(rows, f"{root}/exposure", f"{root}/checkpoint", available_now=True))
    return spark.read.schema(rows.schema).parquet(f"{root}/exposure")


def stream_contracts_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode every message and land it in raw JSON, bronze Parquet and the
    silver ``contratosStream`` table; returns the silver table."""
    root = scratch_dir(spark, "stream-ingest")
    _run(ingest.start_ingest(topic_stream(spark, source_dir), f"{root}/lake",
                             f"{root}/checkpoint", available_now=True))
    return ingest.read_stream_layer(spark, f"{root}/lake", "silver").select(*DECODED_COLUMNS)


def replay_contract_stream(spark: SparkSession, source_dir: str, since: datetime = REPLAY_SINCE) -> DataFrame:
    """Land every message, then all from ``since`` on once more, as after a
    correction of the decoding. Returns where the replay started in each
    partition and how many of the silver rows are older and how many are its own."""
    root = scratch_dir(spark, "stream-replay")
    _run(ingest.start_ingest(topic_stream(spark, source_dir), f"{root}/lake", f"{root}/checkpoint", available_now=True))
    ranges = ingest.replay(spark, RawTables(spark, source_dir).contratos_stream(), topic_stream(spark, source_dir),
                           f"{root}/lake", f"{root}/replay", since)
    own = F.col("batch").startswith(replay.PREFIX)
    counts = (ingest.read_stream_layer(spark, f"{root}/lake", "silver").groupBy("topic", "partition")
              .agg(F.count_if(~own).alias("kept"), F.count_if(own).alias("replayed")))
    same = counts["topic"].eqNullSafe(ranges["topic"]) & counts["partition"].eqNullSafe(ranges["partition"])
    return ranges.join(counts, same).select(ranges["topic"], ranges["partition"], "start_offset", "kept", "replayed")


def stream_repeat_risk_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk contracts whose customer had another one within the 30 days up to
    theirs, with the number of contracts in that time."""
    root = scratch_dir(spark, "stream-repeats")
    _run(repeats.start_reports(topic_stream(spark, source_dir), f"{root}/table", f"{root}/checkpoint", available_now=True))
    return repeats.read_reports(spark, f"{root}/table")


def stream_duplicate_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages sent more than once (identical bytes)."""
    return msg.duplicate_messages(RawTables(spark, source_dir).contratos_stream())


def stream_late_messages(spark: SparkSession, source_dir: str, threshold_days: int = 1) -> DataFrame:
    """Messages arriving more than ``threshold_days`` after their registration day."""
    return msg.late_messages(RawTables(spark, source_dir).contratos_stream(), threshold_days)


def stream_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that cannot be decoded as a complete contract, stored with
    their original bytes and read back."""
    root = scratch_dir(spark, "stream-quarantine")
    rows = msg.quarantine(RawTables(spark, source_dir).contratos_stream())
    rows.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{root}/quarantine")


def publish_contracts(spark: SparkSession, source_dir: str, topic: str = "contratos") -> DataFrame:
    """Publish every contract document row as a keyless JSON message and read
    the published messages back, decoded."""
    root = scratch_dir(spark, "publish")
    messages = msg.encode_contracts(RawTables(spark, source_dir).contratos())
    msg.publish(messages, topic, format="parquet", path=f"{root}/topic")
    return msg.read_published(spark.read.parquet(f"{root}/topic"))


PUBLISH_CONTRACTS_SQL = "SELECT idcliente, idcontrato, datacadastro, contrato FROM contratos"

_DM = sql.DECODED_MESSAGES

DECODE_CONTRACTS_SQL = (
    f"SELECT partition, \"offset\", IDCLIENTE, IDCONTRATO, DATACADASTRO, CONTRATO FROM {_DM}")

DAILY_RISK_COUNTS_SQL = (
    f"SELECT DATACADASTRO, count(*) AS TOTAL FROM {_DM} WHERE CONTRATO LIKE '%{RISK_TERM}%' "
    "GROUP BY ALL")

STREAM_CONTRACTS_PER_DAY_SQL = (
    f"SELECT {sql.UTC_DAY} AS day, count(*) AS messages, count(IDCONTRATO) AS decoded, "
    f"count_if(coalesce(CONTRATO LIKE '%{RISK_TERM}%', false)) AS risk FROM {_DM} GROUP BY ALL")

STREAM_HOURLY_CONTRACT_COUNTS_SQL = (
    "SELECT time_bucket(INTERVAL 1 hour, \"timestamp\") AS window_start, count(*) AS messages, "
    f"count_if(coalesce(CONTRATO LIKE '%{RISK_TERM}%', false)) AS risk FROM {_DM} GROUP BY ALL")

STREAM_CONTRACTS_DEDUPLICATED_SQL = f"""
SELECT IDCONTRATO, m.IDCLIENTE, m.DATACADASTRO, m.CONTRATO, m.partition, m."offset" FROM (
  SELECT IDCONTRATO, arg_min({{'IDCLIENTE': IDCLIENTE, 'DATACADASTRO': DATACADASTRO,
      'CONTRATO': CONTRATO, 'partition': partition, 'offset': "offset"}},
      ("timestamp", partition, "offset")) AS m
  FROM {_DM} WHERE IDCONTRATO IS NOT NULL GROUP BY IDCONTRATO)"""

STREAM_RISK_ALERTS_SQL = (
    f"SELECT partition, \"offset\", IDCONTRATO, IDCLIENTE, DATACADASTRO, \"timestamp\" FROM {_DM} "
    f"WHERE CONTRATO LIKE '%{RISK_TERM}%'")

STREAM_RISK_EXPOSURE_SQL = f"""
SELECT partition, "offset", IDCONTRATO, customer, customer IS NOT NULL AND customer IN (SELECT IDCLIENTE FROM clientes) AS known,
       coalesce(open_rentals, 0) AS open_rentals, coalesce(rentals, 0) AS rentals, revenue
FROM (SELECT *, CASE WHEN regexp_full_match(trim(IDCLIENTE, ' '), '[0-9]+') THEN TRY_CAST(trim(IDCLIENTE, ' ') AS BIGINT) END AS customer
      FROM {_DM} WHERE CONTRATO LIKE '%{RISK_TERM}%')
LEFT JOIN (SELECT IDCLIENTE AS id, count(*) AS rentals, CAST(sum(TOTAL) AS DECIMAL(20,2)) AS revenue,
                  count_if(DATAENTREGA IS NULL AND DATALOCACAO <= DATE '{BUSINESS_END_DATE}') AS open_rentals
           FROM {sql.CURRENT_RENTALS} GROUP BY ALL) ON id = customer"""

STREAM_REPEAT_RISK_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT customer, IDCONTRATO, "time", count(*) OVER (PARTITION BY customer ORDER BY "time"
      RANGE BETWEEN INTERVAL {repeats.HOURS} HOURS PRECEDING AND CURRENT ROW) AS contracts
  FROM (SELECT CASE WHEN regexp_full_match(trim(IDCLIENTE, ' '), '[0-9]+') THEN TRY_CAST(trim(IDCLIENTE, ' ') AS BIGINT) END AS customer,
               IDCONTRATO, min("timestamp") AS "time"
        FROM {_DM} WHERE CONTRATO LIKE '%{RISK_TERM}%' GROUP BY ALL)
  WHERE customer IS NOT NULL AND IDCONTRATO IS NOT NULL)
WHERE contracts > 1"""

STREAM_CONTRACTS_INGEST_SQL = f"SELECT IDCLIENTE, IDCONTRATO, DATACADASTRO, CONTRATO FROM {_DM}"

REPLAY_CONTRACT_STREAM_SQL = f"""
SELECT topic, partition, start_offset, count_if("offset" < start_offset) AS kept, count_if("offset" >= start_offset) AS replayed
FROM (SELECT *, coalesce(min("offset") FILTER ("timestamp" >= TIMESTAMPTZ '{REPLAY_SINCE.isoformat()}') OVER place,
                         max("offset") OVER place + 1) AS start_offset
      FROM contratos_stream WINDOW place AS (PARTITION BY topic, partition))
GROUP BY ALL"""

STREAM_DUPLICATE_MESSAGES_SQL = """
SELECT f.p AS first_partition, f.o AS first_offset, copies, f.t AS first_timestamp, last_timestamp
FROM (SELECT min({'t': "timestamp", 'p': partition, 'o': "offset"}) AS f, count(*) AS copies,
             max("timestamp") AS last_timestamp
      FROM contratos_stream WHERE octet_length(value) > 0 GROUP BY value HAVING count(*) >= 2)"""

STREAM_LATE_MESSAGES_SQL = f"""
SELECT partition, "offset", IDCONTRATO, DATACADASTRO, message_day, days_late FROM (
  SELECT *, {sql.UTC_DAY} AS message_day,
         CAST({sql.UTC_DAY} - DATACADASTRO AS INTEGER) AS days_late FROM {_DM})
WHERE DATACADASTRO IS NOT NULL AND days_late > 1"""

STREAM_QUARANTINE_SQL = """
SELECT partition, "offset", reason, value FROM (
  SELECT partition, "offset", value, CASE
    WHEN s IS NULL OR s = '' OR NOT json_valid(s) OR json_type(CAST(s AS JSON)) <> 'OBJECT' THEN 'not_json'
    WHEN NOT list_has_all(json_keys(CAST(s AS JSON)), ['idcliente', 'idcontrato', 'datacadastro', 'contrato'])
      THEN 'missing_field'
  END AS reason
  FROM (SELECT *, try(decode(value)) AS s FROM contratos_stream))
WHERE reason IS NOT NULL"""

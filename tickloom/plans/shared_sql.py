"""DuckDB SQL fragments shared by multiple queries."""

CHANGE_PCT = "(close::DOUBLE - open::DOUBLE) / nullif(open::DOUBLE, 0) * 100"


def as_decimal(expr: str, sql_type: str = "DECIMAL(12,2)") -> str:
    """Cast a double to decimal via its shortest string form, rounding half away from zero; null on overflow."""
    return f"try_cast(({expr})::VARCHAR AS {sql_type})"


def select_as_decimals(*price_cols: str) -> str:
    """Build a select list that casts the given price columns to decimals, preserving their names."""
    return ", ".join(f"{as_decimal(col)} AS {col}" for col in price_cols)


VALID_TICKS = """(
    SELECT *, coalesce(event_time, received_at) AS tick_time, date_trunc('minute', tick_time) AS window_start
    FROM ticks WHERE message_id IS NOT NULL AND symbol IS NOT NULL AND isfinite(price))"""

IS_STORABLE_TICK = f"length(symbol) <= 10 AND {as_decimal('price')} IS NOT NULL"

BAR_MEASURES = """
    first(price ORDER BY tick_time, message_id, price) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY tick_time, message_id, price) AS close,
    count(*) AS event_count,
    first(message_id ORDER BY tick_time, message_id, price) AS first_message_id,
    last(message_id ORDER BY tick_time, message_id, price) AS last_message_id"""


def minute_bars(ticks: str, condition: str = "true") -> str:
    """Build a subquery that aggregates the ticks matching `condition` into one-minute bars."""
    return f"""(
    SELECT symbol, window_start, window_start + INTERVAL 1 MINUTE AS window_end, {BAR_MEASURES}
    FROM {ticks} WHERE {condition} GROUP BY symbol, window_start)"""


def with_prior_max_time(ticks: str) -> str:
    """Build a subquery that adds the maximum `tick_time` of all earlier arrivals to each tick."""
    return f"""(
    SELECT *, max(tick_time) OVER (
        ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_time
    FROM {ticks})"""


STORED_BAR_PROJECTION = f"""
    symbol, window_start, window_end, {select_as_decimals("open", "high", "low", "close")},
    event_count::INT AS event_count, first_message_id, last_message_id"""

VALID_EMISSIONS = f"""(
    SELECT *, {CHANGE_PCT} AS change_pct FROM bar_emissions
    WHERE length(symbol) <= 10
      AND {" AND ".join(f"{as_decimal(col)} IS NOT NULL" for col in ("open", "high", "low", "close"))})"""

BAR_MOVES = f"(SELECT *, {CHANGE_PCT} AS move, abs(move) AS size FROM stored_bars WHERE open > 0 AND close > 0)"

# Merges each bar's rows from `steps` in `step` order, skipping any that repeat the bar's current `last_message_id`.
GUARDED_MERGE_CTE = """
states AS (
    SELECT symbol, window_start, step, high, low, close, event_count, last_message_id, 0::BIGINT AS ignored
    FROM steps WHERE step = 1
    UNION ALL
    SELECT symbol, window_start, incoming.step,
           if(applies, greatest(bar.high, incoming.high), bar.high),
           if(applies, least(bar.low, incoming.low), bar.low),
           if(applies, incoming.close, bar.close),
           if(applies, incoming.event_count, bar.event_count),
           if(applies, incoming.last_message_id, bar.last_message_id),
           bar.ignored + if(applies, 0, 1)
    FROM states bar JOIN steps incoming USING (symbol, window_start),
         LATERAL (SELECT bar.last_message_id != incoming.last_message_id AS applies)
    WHERE incoming.step = bar.step + 1),
guarded AS (
    SELECT * FROM states QUALIFY step = max(step) OVER (PARTITION BY symbol, window_start))"""

DECODED_RECORDS = r"""(
    WITH parsed AS (
        SELECT *, try_cast(try(decode(record_value)) AS JSON) AS payload FROM tick_records),
    typed AS (
        SELECT *,
            CASE WHEN json_type(payload, '$.message_id') LIKE '%BIGINT'
                 THEN try_cast(payload ->> '$.message_id' AS BIGINT) END AS message_id,
            CASE WHEN json_type(payload, '$.symbol') = 'VARCHAR' THEN payload ->> '$.symbol' END AS symbol,
            CASE WHEN json_type(payload, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN try_cast(payload ->> '$.price' AS DOUBLE) END AS price,
            CASE WHEN json_type(payload, '$.volume') LIKE '%BIGINT'
                 THEN try_cast(payload ->> '$.volume' AS INT) END AS volume,
            regexp_extract(payload ->> '$.event_time',
                '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$', ['local', 'zone']) AS written
        FROM parsed)
    SELECT topic, partition_no, record_offset, record_time, message_id, symbol, price, volume,
        CASE WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
             WHEN message_id IS NULL THEN 'message_id'
             WHEN symbol IS NULL THEN 'symbol'
             WHEN isfinite(price) IS NOT TRUE THEN 'price' END AS reject_reason,
        make_timestamp(epoch_us(try_cast(
            written.local || if(written.zone = '', 'Z', written.zone) AS TIMESTAMPTZ))) AS payload_time,
        coalesce(payload_time, record_time) AS event_time
    FROM typed)"""


def chunks_sql(relation: str) -> str:
    """Build a subquery that explodes each row's `text` into numbered sentence chunks."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"""(
    SELECT * EXCLUDE (text, pieces), (generate_subscripts(pieces, 1) - 1)::INT AS chunk_no, unnest(pieces) AS content
    FROM (SELECT *, list_filter([regexp_replace(piece, '^{whitespace}|{whitespace}$', '', 'g')
                                 FOR piece IN string_split(text, '.')],
                                lambda piece: piece != '') AS pieces
          FROM {relation}))"""


def document_versions_sql(version_rank: int) -> str:
    """Build a subquery for each path's latest (rank 1) or previous (rank 2) successful put, decoded as text."""
    return f"""(
    SELECT path, put_no, try(decode(body)) AS text FROM text_objects WHERE body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY put_no DESC) = {version_rank})"""


def words_sql(text_col: str) -> str:
    """Build an expression that tokenizes text into a list of lowercase words."""
    return rf"regexp_extract_all(lower({text_col}), '[\pL\pN]+')"


def hash_slots_sql(text_col: str) -> str:
    """Build an expression that lists each word's slot in the feature hashing encoder."""
    return f"[('0x' || md5(word)[:8])::BIGINT % 384 FOR word IN {words_sql(text_col)}]"


SLOT_COUNTS = "[coalesce(counts[slot], 0)::FLOAT FOR slot IN range(384)]"

IS_USABLE_EMBEDDING = """(
    len(embedding) = 384 AND len(list_filter(embedding, lambda value: isfinite(value))) = 384
    AND len(list_filter(embedding, lambda value: value != 0)) > 0)"""

"""Validate scoring file lines, build prediction events and serialize them into event tracker payloads."""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.functions.columns import to_aliased_columns
from playerworth.models.linear import MODEL_VERSION, LinearModel
from playerworth.operators.ranking import number_rows
from playerworth.schemas import FEATURES, SCORING_FILE_SCHEMA

# Event name, type and time of day (on the registration date) required by the event tracker.
EVENT_NAME = "ai_pred_180revenue"
EVENT_TYPE = "track_update"
EVENT_HOUR = 22
EVENT_ZONE = "+08:00"

# A payload is a single value built in a single task, so anything larger must be split.
MAX_PAYLOAD_BYTES = 1 << 30
# About 1 MB of JSON: a good part size when the receiver does not need the whole group in one payload.
MAX_PAYLOAD_RECORDS = 10_000
# Upper bound on a record's serialized size, excluding its two ids.
_RECORD_BYTES = 100

# Spark's casts are more lenient than the file format: they accept spaces, 'NaN', '1d' and '2023-1-5'.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NUM_FIELDS = len(SCORING_FILE_SCHEMA)
_NUM_KEY_FIELDS = _NUM_FIELDS - len(FEATURES)


def validate_lines(lines: DataFrame, trusted: str = "TRUE") -> DataFrame:
    """Parse and validate each line, adding its `fields` count, `status` and first `bad_field` position.

    Lines are split on every comma, without quoting or trimming. Empty numeric fields are parsed as 0. `trusted`
    is a SQL predicate that is false for lines from a file whose header does not match the expected fields.
    """
    is_record = f"{trusted} AND line_no != 1 AND size(pieces) = {_NUM_FIELDS}"
    number_expr = f"CASE WHEN piece IN ('', '0') THEN 0D WHEN piece RLIKE r'{_NUMBER_PATTERN}' THEN double(piece) END"
    features_expr = f"transform(slice(pieces, {_NUM_KEY_FIELDS + 1}, {len(FEATURES)}), piece -> {number_expr})"
    parsed = lines.selectExpr("*", "split(line_text, ',') AS pieces").selectExpr(
        *lines.columns,
        "size(pieces) AS fields",
        "pieces[0] AS account_id",
        f"IF(get(pieces, 1) RLIKE r'{_DATE_PATTERN}', try_cast(get(pieces, 1) AS DATE), NULL) AS register_date_utc8",
        f"IF({is_record}, {features_expr}, NULL) AS numbers",
    )
    invalid_mask = "transform(numbers, number -> number IS NULL OR abs(number) = double('infinity'))"
    bad_field_expr = f"""
        CASE
            WHEN numbers IS NULL THEN NULL
            WHEN account_id = '' THEN 1
            WHEN register_date_utc8 IS NULL THEN 2
            WHEN array_contains({invalid_mask}, TRUE) THEN int(array_position({invalid_mask}, TRUE)) + {_NUM_KEY_FIELDS}
        END
    """
    status_expr = f"""
        CASE
            WHEN NOT {trusted} THEN 'bad_header'
            WHEN line_no = 1 THEN 'header'
            WHEN fields != {_NUM_FIELDS} THEN 'field_count'
            WHEN bad_field = 1 THEN 'no_account'
            WHEN bad_field = 2 THEN 'bad_date'
            WHEN bad_field IS NOT NULL THEN 'bad_number'
            ELSE 'ok'
        END
    """
    validated_lines = parsed.withColumn("bad_field", F.expr(bad_field_expr)).withColumn(
        "status", F.expr(status_expr)
    )
    return validated_lines.withColumn(
        "line_text", F.expr("IF(status = 'ok', NULL, line_text)")
    )


def get_accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines with their account id, registration date and `features`."""
    valid_lines = validated_lines.filter("status = 'ok'")
    return valid_lines.selectExpr(
        "file_id", "line_no", "account_id", "register_date_utc8", "numbers AS features"
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    invalid_lines = validated_lines.filter("status NOT IN ('ok', 'header')")
    return invalid_lines.select(
        "file_id", "line_no", "line_text", "status", "bad_field"
    )


def build_prediction_events(
    df: DataFrame, model: LinearModel, timezone: str = EVENT_ZONE
) -> DataFrame:
    """Score each row, replacing `features` with `pred`, and add event metadata."""
    return add_event_metadata(
        df.withColumn("pred", model.prediction()).drop("features"), timezone
    )


def add_event_metadata(predictions: DataFrame, timezone: str = EVENT_ZONE) -> DataFrame:
    """Add the event timestamp `ts_replace` and the `event_id`.

    The id is derived only from the account and its registration date, so the tracker overwrites older predictions.
    """
    date_col = "register_date_utc8"
    timestamp_expr = f"make_timestamp_ltz(year({date_col}), month({date_col}), day({date_col}), {EVENT_HOUR}, 0, 0, '{timezone}')"
    with_timestamp = predictions.withColumn(
        "ts_replace", F.expr(f"unix_millis({timestamp_expr})")
    )
    return with_timestamp.withColumn(
        "event_id", F.expr("concat(account_id, '_', string(ts_replace))")
    )


def diff_events(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return the changed events, each with an `action`: insert, update, or stale if it is missing from `new`."""
    join_keys = ["event_id", "account_id", "ts_replace", MODEL_VERSION]
    action_expr = f"""
        CASE
            WHEN old_pred IS NULL THEN 'insert'
            WHEN pred IS NULL THEN 'stale'
            WHEN abs(pred - old_pred) > {tolerance}D THEN 'update'
        END
    """
    joined = old.selectExpr(*join_keys, "pred AS old_pred").join(
        new.select(*join_keys, "pred"), join_keys, "full"
    )
    return joined.selectExpr(
        *join_keys, f"{action_expr} AS action", "old_pred", "pred"
    ).filter("action IS NOT NULL")


def build_payloads(
    events: DataFrame,
    group: Sequence[str],
    order: str,
    now: datetime,
    max_records: int | None = None,
) -> DataFrame:
    """Build one JSON `payload` per group, wrapping its events, sorted by `order`, in the tracker's envelope.

    If `max_records` is set, return one row per group and `part`, each with at most that many events. Otherwise,
    raise `ValueError` before building any payload if a group's estimated size exceeds `MAX_PAYLOAD_BYTES`.
    """
    if max_records is None:
        estimated_bytes = F.sum(
            F.octet_length("account_id") + F.octet_length("event_id") + _RECORD_BYTES
        ).alias("bytes")
        if (
            oversized_groups := events.groupBy(*group)
            .agg(estimated_bytes)
            .filter(f"bytes > {MAX_PAYLOAD_BYTES}")
            .take(1)
        ):
            raise ValueError(
                f"the events of {oversized_groups[0]} do not fit into one payload; split them with max_records"
            )
    else:
        events = number_rows(events, group, [order]).withColumn(
            "part", F.expr(f"(position - 1) DIV {max_records}")
        )
        group = [*group, "part"]

    record_expr = "named_struct('#account_id', account_id, 'ts_replace', ts_replace, 'pred', pred, '#event_id', event_id)"
    serialized = events.selectExpr(
        *group, "pred", f"struct({order}, to_json({record_expr}) AS text) AS record"
    )
    header = {
        "#event_name": EVENT_NAME,
        "#type": EVENT_TYPE,
        "ts": int(now.timestamp()) * 1000,
    }
    prefix, suffix = json.dumps({"result": ["records"], **header}).split('"records"')
    agg_exprs = {
        "records": "count(*)",
        "pred_total": "sum(pred)",
        "event_name": f"'{EVENT_NAME}'",
        "event_type": f"'{EVENT_TYPE}'",
        "ts": f"{header['ts']}L",
        "payload": f"concat('{prefix}', array_join(sort_array(collect_list(record)).text, ','), '{suffix}')",
    }
    return serialized.groupBy(*group).agg(*to_aliased_columns(agg_exprs))

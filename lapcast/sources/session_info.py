"""Flatten nested session JSON into named leaf values.

Keys are not known in advance and can nest to any depth. Spark's JSON functions need a schema or a fixed depth,
reformat numbers and hide duplicate keys, so payloads are parsed in Python with an Arrow UDF.
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from lapcast.functions.names import stored_name
from lapcast.operators.skew import column_names
from lapcast.schemas import SESSION_KEY, STRING, build_schema

_RECORD_SCHEMA = build_schema(leaves=MapType(STRING, STRING), problem=STRING)
_ARROW_RECORD_TYPE = pa.struct(
    [("leaves", pa.map_(pa.string(), pa.string())), ("problem", pa.string())]
)
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_json(payload: str) -> tuple:
    """Parse objects as tuples of pairs and numbers as bytes, to preserve duplicate keys and number formatting."""
    record = json.loads(
        payload,
        object_pairs_hook=tuple,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_json_constant,
    )
    if not isinstance(record, tuple):
        raise ValueError("The payload is not an object")
    return record


def _to_compact_json(value: object) -> str:
    if isinstance(value, tuple):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(item)}"
                for key, item in value
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return (
        value.decode()
        if isinstance(value, bytes)
        else json.dumps(value, ensure_ascii=False)
    )


def _to_text(value: object) -> str:
    text = value if isinstance(value, str) else _to_compact_json(value)
    return (
        text
        if text.isascii()
        else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _flatten(payload: str, normalize_name: Callable[[str], str]) -> dict:
    leaves = []
    try:
        stack = list(reversed(_parse_json(payload)))
        while stack:
            path, value = stack.pop()
            if isinstance(value, tuple):
                stack.extend((f"{path}.{key}", item) for key, item in reversed(value))
            else:
                leaves.append(
                    (normalize_name(path), None if value is None else _to_text(value))
                )
    except (ValueError, RecursionError):
        return {"problem": "not_a_json_object"}
    return (
        {"leaves": leaves}
        if len(dict(leaves)) == len(leaves)
        else {"problem": "colliding_names"}
    )


def _flatten_batch(payloads: pa.Array) -> pa.Array:
    normalize_name = lru_cache(maxsize=4096)(stored_name)
    return pa.array(
        [_flatten(payload, normalize_name) for payload in payloads.to_pylist()],
        _ARROW_RECORD_TYPE,
    )


def parse_session_info(session_info_df: DataFrame) -> DataFrame:
    """Parse each session's non-null payload into a ``leaves`` map keyed by column name, or a ``problem`` on failure.

    A leaf is any non-object value, named after its key path. Arrays are kept as JSON strings.
    """
    payloads = (
        session_info_df.filter(F.col("payload").isNotNull())
        .select(*SESSION_KEY, "payload")
        .distinct()
    )
    # Mark the UDF nondeterministic so that Spark doesn't parse every payload again when filtering on the result.
    flatten_udf = F.arrow_udf(_flatten_batch, _RECORD_SCHEMA).asNondeterministic()
    return payloads.withColumn("record", flatten_udf("payload")).select(
        *SESSION_KEY, "record.*"
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the session key and ``leaves`` of records with at least one leaf."""
    return records_df.filter(F.size("leaves") > 0).select(*SESSION_KEY, "leaves")


def explode_session_leaves(records_df: DataFrame) -> DataFrame:
    """Explode parsed or stored records into one row per session and leaf."""
    return records_df.select(
        *SESSION_KEY, F.explode("leaves").alias("column_name", "leaf_value")
    )


def with_leaf_columns(
    records_df: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Expand the leaves in ``names`` (all by default) into columns, dropping records that have no leaves.

    Leaf names that are empty or collide with a key column are prefixed with ``leaf:``. Omitting ``names`` scans
    ``records_df`` twice, and raises ``ValueError`` if there are too many distinct leaves for a schema.
    """
    if names is None:
        names = column_names(
            explode_session_leaves(records_df).select("column_name"),
            instead="session_leaves",
        )
    leaf_cols = (
        F.col("leaves")[name].alias(
            f"leaf:{name}" if name in ("", *SESSION_KEY) else name
        )
        for name in names
    )
    return filter_valid_records(records_df).select(*SESSION_KEY, *leaf_cols)


def get_rejected_payloads(records_df: DataFrame) -> DataFrame:
    """Return the sessions whose payload ``parse_session_info`` could not flatten, with the reason."""
    return records_df.filter(F.col("problem").isNotNull()).select(
        *SESSION_KEY, "problem"
    )

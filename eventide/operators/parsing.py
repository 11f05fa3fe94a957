"""Ingest: raw broker records to typed rows, with bad records quarantined.

Every parser returns the typed fields plus an ``error`` column: null for a
good record; for a bad one all fields are null and ``error`` says why.  The
caller routes ``error IS NOT NULL`` rows to a quarantine table or, in strict
mode, fails the job on the first one (``raise_error``).  All checks are
column expressions, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import strict_int, strict_long, trim_controls

# Field kinds of delimited lines.
TEXT = "text"
INT = "int"
LONG = "long"

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def utf8_text(value: str | Column) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    col = F.col(value) if isinstance(value, str) else value
    text = col.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_delimited(df: DataFrame, value: str, fields: list[tuple[str, str]], delimiter: str = ",") -> DataFrame:
    """Split ``value`` (bytes or text) on ``delimiter`` into typed fields.

    A line needs at least ``len(fields)`` pieces; each piece is stripped of
    characters up to U+0020 at both ends and extra pieces are ignored.
    ``int`` and ``long`` pieces must be an optional minus and ASCII digits in
    range.  Adds the field columns and ``error``.
    """
    raw = df.schema[value].dataType.simpleString()
    text = utf8_text(value) if raw == "binary" else F.col(value)
    parts = F.split(text, _regex_literal(delimiter), -1)
    parsed = []
    problems = [
        F.when(F.col(value).isNull(), F.lit("null value")),
        F.when(text.isNull(), F.lit("not UTF-8")),
        F.when(F.size(parts) < len(fields), F.lit(f"fewer than {len(fields)} fields")),
    ]
    for i, (name, kind) in enumerate(fields):
        piece = trim_controls(F.try_element_at(parts, F.lit(i + 1)))
        if kind == TEXT:
            typed = piece
        elif kind == INT:
            typed = strict_int(piece)
            problems.append(F.when(typed.isNull(), F.lit(f"{name} is not a 32-bit integer")))
        elif kind == LONG:
            typed = strict_long(piece)
            problems.append(F.when(typed.isNull(), F.lit(f"{name} is not a 64-bit integer")))
        else:
            raise ValueError(kind)
        parsed.append((name, typed))
    error = F.coalesce(*problems)
    staged = df.withColumn("error", error)
    return staged.select(
        *[c for c in df.columns],
        *[F.when(F.col("error").isNull(), typed).alias(name) for name, typed in parsed],
        "error",
    )


def _regex_literal(s: str) -> str:
    import re

    return re.escape(s)


def _json_object(df: DataFrame, value: str) -> DataFrame:
    """Add ``_text`` (valid UTF-8 or null), ``_doc`` (parsed VARIANT or null) and ``_is_object``."""
    staged = df.withColumn("_text", utf8_text(value))
    # The parser stops after the first value.  Only text that is one whole value leaves the mark behind it in second place.
    mark = F.xxhash64("_text").cast("string")
    staged = staged.withColumn("_pair", F.try_parse_json(F.concat(F.lit("["), "_text", F.lit(',"'), mark, F.lit('"]'))))
    item = F.try_variant_get("_pair", "$[0]", "variant")
    staged = staged.withColumn("_doc", F.when(F.try_variant_get("_pair", "$[1]", "string") == mark, item)).drop("_pair")
    return staged.withColumn(
        "_is_object", F.col("_doc").isNotNull() & F.col("_text").rlike(r"^[ \t\n\r]*\{")
    )


def _field_type(name: str) -> Column:
    """JSON type of a top-level field: null when absent, ``VOID`` for JSON null."""
    return F.schema_of_variant(F.try_variant_get(F.col("_doc"), f"$.{name}", "variant"))


def decode_json_clicks(df: DataFrame, value: str) -> DataFrame:
    """Decode JSON click objects; adds ``user``, ``url``, ``ts`` and ``error``.

    The value must be UTF-8 text holding one JSON object; key order, white
    space and extra keys do not matter.  ``user`` and ``url`` must be strings
    or null/absent; ``ts`` an integral JSON number that fits 64 bits, or
    null/absent.  Quoted or fractional numbers are errors.  Parsing goes
    through Spark's ``VARIANT`` once per record, so each field's JSON type is
    visible.
    """
    staged = _json_object(df, value).select(
        "*", _field_type("user").alias("_user_t"), _field_type("url").alias("_url_t"),
        _field_type("ts").alias("_ts_t"),
    )

    def string_or_null(t: str) -> Column:
        return F.col(t).isNull() | F.col(t).isin("VOID", "STRING")

    problems = [
        F.when(F.col(value).isNull(), F.lit("null value")),
        F.when(F.col("_text").isNull(), F.lit("not UTF-8")),
        F.when(F.col("_doc").isNull(), F.lit("not JSON")),
        F.when(~F.col("_is_object"), F.lit("not a JSON object")),
        F.when(~string_or_null("_user_t"), F.lit("user is not a string")),
        F.when(~string_or_null("_url_t"), F.lit("url is not a string")),
        F.when(
            ~(F.col("_ts_t").isNull() | F.col("_ts_t").isin("VOID", *_INTEGRAL)),
            F.lit("ts is not a 64-bit integer"),
        ),
    ]
    checked = staged.withColumn("error", F.coalesce(*problems))
    ok = F.col("error").isNull()
    doc = F.col("_doc")
    return checked.select(
        *df.columns,
        F.when(ok, F.try_variant_get(doc, "$.user", "string")).alias("user"),
        F.when(ok, F.try_variant_get(doc, "$.url", "string")).alias("url"),
        F.when(ok, F.try_variant_get(doc, "$.ts", "bigint")).alias("ts"),
        "error",
    )


def json_url(df: DataFrame, value: str) -> DataFrame:
    """The ``url`` of records holding one JSON object; adds ``url``, ``accepted`` and ``reason``.

    Records that are null, empty, not UTF-8, not JSON or not an object are
    not accepted (``reason`` says why, for the quarantine); for accepted ones
    ``url`` is the string under "url", or null when the key is absent or null.
    """
    staged = _json_object(df, value).withColumn("_url_t", _field_type("url"))
    reason = F.coalesce(
        F.when(F.col(value).isNull(), F.lit("null value")),
        F.when(F.col("_text").isNull(), F.lit("not UTF-8")),
        F.when(F.col("_doc").isNull(), F.lit("not JSON")),
        F.when(~F.col("_is_object"), F.lit("not a JSON object")),
        F.when(~(F.col("_url_t").isNull() | F.col("_url_t").isin("VOID", "STRING")), F.lit("url is not a string")),
    )
    checked = staged.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    return checked.select(
        *df.columns,
        F.when(accepted, F.try_variant_get(F.col("_doc"), "$.url", "string")).alias("url"),
        accepted.alias("accepted"),
        "reason",
    )


def fail_on_error(df: DataFrame, error: str = "error", ident: list[str] | None = None) -> DataFrame:
    """Strict mode: fail the job at the first bad record, naming it."""
    ident = ident or []
    label = F.concat_ws(
        " ", F.lit("bad record"), *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ident],
        F.lit(":"), F.col(error)
    )
    return df.withColumn(error, F.when(F.col(error).isNotNull(), F.raise_error(label)).otherwise(F.col(error)))


def split_quarantine(parsed: DataFrame, fields: list[str], ident: list[str]) -> tuple[DataFrame, DataFrame]:
    """Good rows (typed fields) and quarantined rows (identity, raw value, reason)."""
    good = parsed.where(F.col("error").isNull()).select(*ident, *fields)
    bad = parsed.where(F.col("error").isNotNull()).drop(*fields)
    return good, bad

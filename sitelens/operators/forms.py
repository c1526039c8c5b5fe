"""Form-value cleaning rules of the site's placeholder handling.

Values are one row per submitted field ``(submission_id, field_id, value)``;
field specs ``(field_id, form_id, name, type, placeholder, default_value)``
are a small dimension joined by ``field_id``.  Rows without a spec pass
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


TEXT_TYPES = ("text", "textarea")
STRIP_TYPES = ("text", "password", "textarea")
POLYFILL_SUFFIX = "-polyfill-field"

_SPEC_COLS = ("name", "type", "placeholder", "default_value")


def _with_spec(values: DataFrame, specs: DataFrame, cols=_SPEC_COLS) -> DataFrame:
    spec = specs.select("field_id", *[F.col(c).alias(f"_spec_{c}") for c in cols])
    return values.join(spec, on="field_id", how="left")


def _drop_spec(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_spec_")])


def placeholder_fill(values: DataFrame, specs: DataFrame) -> DataFrame:
    """Fill blank text values with the placeholder and flag placeholder values.

    For text and textarea fields with a placeholder, a null or empty value
    becomes the placeholder and is flagged, and a value equal to the
    placeholder is flagged.  Whitespace is not blank; other types are never
    changed or flagged.
    """
    df = _with_spec(values, specs)
    ph = F.col("_spec_placeholder")
    applies = F.col("_spec_type").isin(*TEXT_TYPES) & ph.isNotNull()
    blank = F.col("value").isNull() | (F.col("value") == "")
    applies = F.coalesce(applies, F.lit(False))
    flagged = applies & (blank | F.coalesce(F.col("value") == ph, F.lit(False)))
    new_value = F.when(applies & blank, ph).otherwise(F.col("value"))
    return _drop_spec(df.withColumn("value", new_value).withColumn("is_placeholder", flagged))


def placeholder_strip(values: DataFrame, specs: DataFrame) -> DataFrame:
    """Clean values as a form does on submit.

    For text, password and textarea fields: a polyfill helper field (name
    ending in ``-polyfill-field``) is dropped, and a value equal to the
    placeholder becomes ``''``.  Everything else is unchanged.
    """
    df = _with_spec(values, specs)
    applies = F.coalesce(F.col("_spec_type").isin(*STRIP_TYPES), F.lit(False))
    polyfill = applies & F.coalesce(F.col("_spec_name").endswith(POLYFILL_SUFFIX), F.lit(False))
    echo = applies & F.coalesce(F.col("value") == F.col("_spec_placeholder"), F.lit(False))
    out = df.filter(~polyfill).withColumn("value", F.when(echo, F.lit("")).otherwise(F.col("value")))
    return _drop_spec(out)


def default_value_for(type_: Column, default: Column, placeholder: Column, value: Column) -> Column:
    """Value a field takes when its form is reset.

    submit and reset keep their value; text and textarea take a non-empty
    default, else the placeholder, else ``''``; every other type (checkbox
    and radio checked state, select's first option, password ...) takes the
    default, ``''`` when null.
    """
    return (
        F.when(type_.isin("submit", "reset"), value)
        .when(
            type_.isin(*TEXT_TYPES),
            F.coalesce(F.when(default != "", default), placeholder, F.lit("")),
        )
        .otherwise(F.coalesce(default, F.lit("")))
    )


def defaults_reset(values: DataFrame, specs: DataFrame, where: Column) -> DataFrame:
    """Reset the rows matching ``where`` to their field defaults.

    Rows not matching ``where`` or without a spec are unchanged; applying it
    twice equals applying it once.
    """
    df = _with_spec(values, specs)
    chosen = F.coalesce(where, F.lit(False)) & F.col("_spec_type").isNotNull()
    reset = default_value_for(
        F.col("_spec_type"), F.col("_spec_default_value"), F.col("_spec_placeholder"), F.col("value")
    )
    return _drop_spec(df.withColumn("value", F.when(chosen, reset).otherwise(F.col("value"))))


def blank_value(value: Column) -> Column:
    """Null, empty, or only spaces, tabs and line breaks."""
    return value.isNull() | value.rlike(r"^[ \t\r\n]*$")


def normalise_email(value: Column) -> Column:
    """Lower-cased address without leading or trailing white space."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def clean_submissions(values: DataFrame, submissions: DataFrame, specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: the accepted and the rejected rows of ``checked_submissions``."""
    checked = checked_submissions(values, submissions, specs)
    clean = checked.where("reason IS NULL").drop("reason")
    return clean, checked.where("reason IS NOT NULL").select("submission_id", "field_id", "value", "reason")


def checked_submissions(values: DataFrame, submissions: DataFrame, specs: DataFrame) -> DataFrame:
    """Validate and clean submitted values: submission_id, form_id, field_id, name, value, reason.

    Exact copies count once.  Rejected, with ``reason``: rows whose field has no
    spec (``unknown_field``), whose submission is unknown
    (``unknown_submission``) or belongs to another form (``form_mismatch``), and
    every row of a (submission_id, field_id) pair that holds more than one
    distinct value (``conflicting_values``; null counts as a value).  They keep
    their value.  The rest have no reason, get ``placeholder_strip``'s rules and
    come out as one row per (submission_id, field_id).
    """
    # Copies are removed before anything is shuffled by submission (the
    # aggregation keeps one row per copy group in every map task), so a row
    # replayed many times never lands whole in one task.
    vals = values.select("submission_id", "field_id", "value").dropDuplicates()
    subs = submissions.select("submission_id", F.col("form_id").alias("_sub_form_id"))
    spec = (
        specs.select(
            "field_id",
            F.col("form_id").alias("_spec_form_id"),
            F.col("name").alias("_spec_name"),
            F.col("type").alias("_spec_type"),
            F.col("placeholder").alias("_spec_placeholder"),
        )
    )
    pair = ["submission_id", "field_id"]
    df = (
        vals.join(subs, on="submission_id", how="left")
        .join(spec, on="field_id", how="left")
        .withColumn("_pair_rows", F.count(F.lit(1)).over(Window.partitionBy(*pair)))
    )
    reason = (
        F.when(F.col("_spec_form_id").isNull(), F.lit("unknown_field"))
        .when(F.col("_sub_form_id").isNull(), F.lit("unknown_submission"))
        .when(F.col("_spec_form_id") != F.col("_sub_form_id"), F.lit("form_mismatch"))
        .when(F.col("_pair_rows") > 1, F.lit("conflicting_values"))
    )
    accepted = F.col("reason").isNull()
    applies = F.col("_spec_type").isin(*STRIP_TYPES)
    polyfill = F.coalesce(applies & F.col("_spec_name").endswith(POLYFILL_SUFFIX), F.lit(False))
    echo = applies & F.coalesce(F.col("value") == F.col("_spec_placeholder"), F.lit(False))
    return df.withColumn("reason", reason).filter(~(accepted & polyfill)).select(
        "submission_id",
        F.col("_sub_form_id").alias("form_id"),
        "field_id",
        F.col("_spec_name").alias("name"),
        F.when(accepted & echo, F.lit("")).otherwise(F.col("value")).alias("value"),
        "reason",
    )

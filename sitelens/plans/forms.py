"""Form-submission reports and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.time import seconds_between
from sitelens.functions.urls import cut_query
from sitelens.operators.asof import latest_before
from sitelens.operators.common import distinct_events
from sitelens.operators.forms import (
    blank_value,
    checked_submissions,
    clean_submissions,
    default_value_for,
    defaults_reset,
    normalise_email,
    placeholder_fill,
    placeholder_strip,
)
from sitelens.operators.stats import frequent_values
from sitelens.sources import read_table
from sitelens.storage import job_dir, read_snapshot, write_checked, write_snapshot


def _values(spark, source_dir):
    return read_table(spark, source_dir, "form_values")


def _specs(spark, source_dir):
    return read_table(spark, source_dir, "field_specs")


def _subs(spark, source_dir):
    return read_table(spark, source_dir, "form_submissions")


def placeholder_fill_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value row with blank text values filled and placeholder values flagged."""
    out = placeholder_fill(_values(spark, source_dir), _specs(spark, source_dir))
    return out.select("submission_id", "field_id", "value", "is_placeholder")


def placeholder_strip_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value row cleaned as on submit (polyfill fields dropped)."""
    out = placeholder_strip(_values(spark, source_dir), _specs(spark, source_dir))
    return out.select("submission_id", "field_id", "value")


def defaults_reset_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value row, with even submission ids reset to their field defaults."""
    out = defaults_reset(_values(spark, source_dir), _specs(spark, source_dir), F.col("submission_id") % 2 == 0)
    return out.select("submission_id", "field_id", "value")


def form_field_blank_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per spec field: value rows, blank rows, placeholder echoes and blank share."""
    vals = _values(spark, source_dir).dropDuplicates()
    spec = _specs(spark, source_dir).select("field_id", "form_id", "name", "type", "placeholder")
    joined = vals.join(spec, on="field_id", how="inner")
    return joined.groupBy("form_id", "field_id", "name", "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(blank_value(F.col("value")), 1)).alias("blank"),
        F.count(F.when(F.col("placeholder").isNotNull() & (F.col("value") == F.col("placeholder")), 1)).alias(
            "placeholder_echo"
        ),
    ).withColumn("blank_share", F.col("blank") / F.col("rows"))


def form_spec_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per form: submissions, missing (submission, field) values, unknown rows, conflicts.

    Missing values are counted as (submissions x spec fields) minus the pairs
    present, so no pair table is ever built.
    """
    specs = _specs(spark, source_dir)
    spec = specs.select("field_id", F.col("form_id").alias("_spec_form"))
    subs = _subs(spark, source_dir).select("submission_id", "form_id")
    vals = _values(spark, source_dir).select("submission_id", "field_id", "value").dropDuplicates()
    rows = vals.join(subs, on="submission_id", how="inner").join(spec, on="field_id", how="left")
    per_pair = rows.groupBy("form_id", "submission_id", "field_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("_spec_form").alias("_spec_form")
    )
    own = F.col("_spec_form").isNotNull() & (F.col("_spec_form") == F.col("form_id"))
    per_form = per_pair.groupBy("form_id").agg(
        F.count(F.when(own, 1)).alias("present_pairs"),
        F.sum(F.when(~own | F.col("_spec_form").isNull(), F.col("n")).otherwise(0)).alias("unknown_rows"),
        F.count(F.when(F.col("n") > 1, 1)).alias("conflicting_pairs"),
    )
    n_fields = specs.groupBy("form_id").agg(F.count(F.lit(1)).alias("n_fields"))
    n_subs = subs.groupBy("form_id").agg(F.count(F.lit(1)).alias("submissions"))
    out = n_fields.join(n_subs, on="form_id", how="left").join(per_form, on="form_id", how="left")
    subs_c = F.coalesce(F.col("submissions"), F.lit(0))
    return out.select(
        "form_id",
        subs_c.alias("submissions"),
        (subs_c * F.col("n_fields") - F.coalesce(F.col("present_pairs"), F.lit(0))).cast("long").alias("missing_values"),
        F.coalesce(F.col("unknown_rows"), F.lit(0)).cast("long").alias("unknown_rows"),
        F.coalesce(F.col("conflicting_pairs"), F.lit(0)).cast("long").alias("conflicting_pairs"),
    )


def form_repeat_submitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail addresses that submitted the same form more than once."""
    spec = (
        _specs(spark, source_dir).filter(F.col("type") == "email").select("field_id", "placeholder")
    )
    vals = _values(spark, source_dir).join(spec, on="field_id", how="inner")
    email = normalise_email(F.col("value"))
    addr = vals.select("submission_id", email.alias("email"), normalise_email(F.col("placeholder")).alias("_ph")).filter(
        F.col("email").isNotNull() & (F.col("email") != "") & (F.col("_ph").isNull() | (F.col("email") != F.col("_ph")))
    )
    subs = _subs(spark, source_dir).select("submission_id", "form_id", "submitted_at")
    per_sub = addr.join(subs, on="submission_id", how="inner").dropDuplicates(["form_id", "email", "submission_id"])
    return per_sub.groupBy("form_id", "email").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
    ).filter(F.col("submissions") >= 2)


def clean_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return clean_submissions(_values(spark, source_dir), _subs(spark, source_dir), _specs(spark, source_dir))


def form_submission_clean_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned values and the quarantine, both partitioned by form_id, in one pass.

    Returns the cleaned table as written.
    """
    out = out_dir or job_dir(spark, "form_values_clean", source_dir)
    checked = checked_submissions(_values(spark, source_dir), _subs(spark, source_dir), _specs(spark, source_dir))
    path = write_checked(checked, out, "clean", ["form_id"])
    return spark.read.parquet(path).select("submission_id", "form_id", "field_id", "name", "value")


def form_source_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """The page that each submission's visitor last clicked on before sending the form.

    Source and delay are null for anonymous visitors and those who never clicked.
    """
    clicks = distinct_events(read_table(spark, source_dir, "click_log").select("event_id", "user_id", "ts", "page_url"))
    subs = _subs(spark, source_dir).select("submission_id", "form_id", "user_id", "submitted_at")
    found = latest_before(subs, clicks, "user_id", "submitted_at", "ts", "event_id", ["ts", "page_url"])
    return found.select("submission_id", "form_id", cut_query(F.col("page_url")).alias("source_url"), seconds_between(F.col("ts"), F.col("submitted_at")).alias("seconds_before"))


FORM_SOURCE_SQL = """
WITH c AS (SELECT DISTINCT event_id, user_id, ts, page_url FROM click_log WHERE user_id IS NOT NULL),
j AS (SELECT s.submission_id, s.form_id, s.submitted_at, c.ts, c.page_url,
             row_number() OVER (PARTITION BY s.submission_id ORDER BY c.ts DESC NULLS LAST, c.event_id DESC) AS rn
      FROM form_submissions s LEFT JOIN c ON c.user_id = s.user_id AND c.ts <= s.submitted_at)
SELECT submission_id, form_id, split_part(page_url, '?', 1) AS source_url,
       (epoch_us(submitted_at) - epoch_us(ts)) / 1e6 AS seconds_before
FROM j WHERE rn = 1
"""


def form_common_answers(spark: SparkSession, source_dir: str, share: float = 0.01, least: int = 2) -> DataFrame:
    """Answers that many submissions of a form share, per field, from the cleaned values.

    Blank answers, passwords and buttons don't count.
    """
    specs = _specs(spark, source_dir).select("field_id", "type")
    clean = form_submission_clean_job(spark, source_dir).join(specs, "field_id", "left")
    answers = clean.where((F.col("value") != "") & ~F.coalesce("type", F.lit("")).isin("password", "submit", "reset"))
    common = frequent_values(answers.select("form_id", "field_id", "name", "value"), ["form_id", "field_id", "name"], "value", share, least)
    return common.select("form_id", "field_id", "name", "value", F.col("rows").alias("submissions"), "share")


def form_submission_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per submission with its cleaned fields as a name -> value map."""
    clean, _q = clean_tables(spark, source_dir)
    fields = clean.groupBy("submission_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("fields")
    )
    subs = _subs(spark, source_dir).select("submission_id", "form_id", "user_id", "submitted_at")
    return fields.join(subs, on="submission_id", how="inner").select(
        "submission_id", "form_id", "user_id", "submitted_at", "fields"
    )


def reset_clean_rows(clean: DataFrame, specs: DataFrame, where) -> DataFrame:
    """Cleaned rows with the chosen ones reset to their field defaults."""
    spec = specs.select("field_id", "type", "placeholder", "default_value")
    joined = clean.join(spec, on="field_id", how="left")
    reset = default_value_for(F.col("type"), F.col("default_value"), F.col("placeholder"), F.col("value"))
    chosen = F.coalesce(where, F.lit(False)) & F.col("type").isNotNull()
    return joined.select(
        "submission_id", "form_id", "field_id", "name",
        F.when(chosen, reset).otherwise(F.col("value")).alias("value"),
    )


def form_reset_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reset even submission ids to defaults and merge them into the cleaned table.

    The merge replaces rows by (submission_id, field_id): the new snapshot is
    the unchosen rows as they were plus the reset chosen rows.  Resetting is
    idempotent, so rerunning the job yields the same table.
    """
    out = out_dir or job_dir(spark, "form_values_clean", source_dir)
    current = read_snapshot(spark, f"{out}/clean")
    if current is None:
        form_submission_clean_job(spark, source_dir, out)
        current = read_snapshot(spark, f"{out}/clean")
    current = current.select("submission_id", "form_id", "field_id", "name", "value")
    chosen = F.col("submission_id") % 2 == 0
    updates = reset_clean_rows(current.filter(chosen), _specs(spark, source_dir), F.lit(True))
    merged = current.join(updates.select("submission_id", "field_id"), on=["submission_id", "field_id"], how="left_anti").unionByName(updates)
    path = write_snapshot(merged, f"{out}/clean", partition_by=["form_id"])
    return spark.read.parquet(path).select("submission_id", "form_id", "field_id", "name", "value")


# Reference SQL (DuckDB dialect, raw tables as views) stating what each report returns.

PLACEHOLDER_FILL_SQL = """
SELECT v.submission_id, v.field_id,
       CASE WHEN s.type IN ('text', 'textarea') AND s.placeholder IS NOT NULL AND (v.value IS NULL OR v.value = '')
            THEN s.placeholder ELSE v.value END AS value,
       coalesce(s.type IN ('text', 'textarea') AND s.placeholder IS NOT NULL
                AND (v.value IS NULL OR v.value = '' OR v.value = s.placeholder), false) AS is_placeholder
FROM form_values v LEFT JOIN field_specs s USING (field_id)
"""

PLACEHOLDER_STRIP_SQL = """
SELECT v.submission_id, v.field_id,
       CASE WHEN s.type IN ('text', 'password', 'textarea') AND v.value = s.placeholder THEN '' ELSE v.value END AS value
FROM form_values v LEFT JOIN field_specs s USING (field_id)
WHERE NOT coalesce(s.type IN ('text', 'password', 'textarea') AND ends_with(s.name, '-polyfill-field'), false)
"""

DEFAULTS_RESET_EVEN_SQL = """
SELECT v.submission_id, v.field_id,
       CASE WHEN v.submission_id % 2 = 0 AND s.type IS NOT NULL THEN
         CASE WHEN s.type IN ('submit', 'reset') THEN v.value
              WHEN s.type IN ('text', 'textarea') THEN coalesce(nullif(s.default_value, ''), s.placeholder, '')
              ELSE coalesce(s.default_value, '') END
       ELSE v.value END AS value
FROM form_values v LEFT JOIN field_specs s USING (field_id)
"""

FORM_FIELD_BLANK_RATE_SQL = """
WITH v AS (SELECT DISTINCT * FROM form_values)
SELECT s.form_id, s.field_id, s.name, s.type, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE v.value IS NULL OR regexp_full_match(v.value, '[ \\t\\r\\n]*'))::BIGINT AS blank,
       count(*) FILTER (WHERE s.placeholder IS NOT NULL AND v.value = s.placeholder)::BIGINT AS placeholder_echo,
       count(*) FILTER (WHERE v.value IS NULL OR regexp_full_match(v.value, '[ \\t\\r\\n]*')) / count(*) AS blank_share
FROM v JOIN field_specs s USING (field_id) GROUP BY 1, 2, 3, 4
"""

FORM_SPEC_COVERAGE_SQL = """
WITH v AS (SELECT DISTINCT submission_id, field_id, value FROM form_values),
vs AS (SELECT v.*, sub.form_id, s.form_id AS spec_form
       FROM v JOIN form_submissions sub USING (submission_id) LEFT JOIN field_specs s USING (field_id)),
forms AS (SELECT DISTINCT form_id FROM field_specs),
subs AS (SELECT form_id, count(*) AS n FROM form_submissions GROUP BY 1),
missing AS (SELECT sub.form_id, count(*) AS n FROM form_submissions sub JOIN field_specs s ON s.form_id = sub.form_id
            WHERE NOT EXISTS (SELECT 1 FROM form_values x
                              WHERE x.submission_id = sub.submission_id AND x.field_id = s.field_id)
            GROUP BY 1),
unknown AS (SELECT form_id, count(*) AS n FROM vs WHERE spec_form IS NULL OR spec_form <> form_id GROUP BY 1),
conflicts AS (SELECT form_id, count(*) AS n FROM (SELECT form_id, submission_id, field_id FROM vs
              GROUP BY 1, 2, 3 HAVING count(*) > 1) GROUP BY 1)
SELECT f.form_id, coalesce(subs.n, 0)::BIGINT AS submissions, coalesce(missing.n, 0)::BIGINT AS missing_values,
       coalesce(unknown.n, 0)::BIGINT AS unknown_rows, coalesce(conflicts.n, 0)::BIGINT AS conflicting_pairs
FROM forms f LEFT JOIN subs USING (form_id) LEFT JOIN missing USING (form_id)
LEFT JOIN unknown USING (form_id) LEFT JOIN conflicts USING (form_id)
"""

FORM_REPEAT_SUBMITTERS_SQL = """
WITH e AS (SELECT v.submission_id, lower(regexp_replace(v.value, '^\\s+|\\s+$', '', 'g')) AS email,
                  lower(regexp_replace(s.placeholder, '^\\s+|\\s+$', '', 'g')) AS ph
           FROM form_values v JOIN field_specs s USING (field_id) WHERE s.type = 'email'),
k AS (SELECT DISTINCT sub.form_id, e.email, sub.submission_id, sub.submitted_at
      FROM e JOIN form_submissions sub USING (submission_id)
      WHERE e.email IS NOT NULL AND e.email <> '' AND (e.ph IS NULL OR e.email <> e.ph))
SELECT form_id, email, count(*)::BIGINT AS submissions, min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM k GROUP BY 1, 2 HAVING count(*) >= 2
"""

FORM_SUBMISSION_CLEAN_SQL = """
WITH v AS (SELECT DISTINCT submission_id, field_id, value FROM form_values),
j AS (SELECT v.*, sub.form_id, s.form_id AS spec_form, s.name, s.type, s.placeholder,
             count(*) OVER (PARTITION BY v.submission_id, v.field_id) AS n
      FROM v LEFT JOIN form_submissions sub USING (submission_id) LEFT JOIN field_specs s USING (field_id))
SELECT submission_id, form_id, field_id, name,
       CASE WHEN type IN ('text', 'password', 'textarea') AND value = placeholder THEN '' ELSE value END AS value
FROM j
WHERE spec_form IS NOT NULL AND form_id IS NOT NULL AND spec_form = form_id AND n = 1
  AND NOT (type IN ('text', 'password', 'textarea') AND ends_with(name, '-polyfill-field'))
"""

FORM_RESET_SQL = f"""
WITH c AS ({FORM_SUBMISSION_CLEAN_SQL})
SELECT c.submission_id, c.form_id, c.field_id, c.name,
       CASE WHEN c.submission_id % 2 = 0 THEN
         CASE WHEN s.type IN ('submit', 'reset') THEN c.value
              WHEN s.type IN ('text', 'textarea') THEN coalesce(nullif(s.default_value, ''), s.placeholder, '')
              ELSE coalesce(s.default_value, '') END
       ELSE c.value END AS value
FROM c JOIN field_specs s USING (field_id)
"""

FORM_COMMON_ANSWERS_SQL = f"""
WITH c AS ({FORM_SUBMISSION_CLEAN_SQL}),
a AS (SELECT c.* FROM c JOIN field_specs s USING (field_id) WHERE value <> '' AND s.type NOT IN ('password', 'submit', 'reset')),
n AS (SELECT form_id, field_id, name, value, count(*) AS submissions FROM a GROUP BY 1, 2, 3, 4),
t AS (SELECT *, sum(submissions) OVER (PARTITION BY field_id) AS total FROM n)
SELECT form_id, field_id, name, value, submissions::BIGINT AS submissions, (submissions / total)::DOUBLE AS share
FROM t WHERE submissions >= 2 AND 100 * submissions >= total
"""

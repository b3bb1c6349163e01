"""Guardrail for machine-generated commentary: a document may quote only the figures in its payload.

Only membership is checked here. `closebook.operators.claims` validates what each figure is attributed to.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from closebook.functions.figures import (
    FIGURE_PATTERN,
    NON_FIGURE_PATTERNS,
    extract_figure_tokens,
    figure_value,
    is_within_tolerance,
    mask_text,
    quoted_figures,
    with_absolute_values,
)
from closebook.functions.json_text import json_numbers
from closebook.rules import QUOTE_TOLERANCE
from closebook.scaling.frames import with_pushdown_barrier
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize


def mask_non_figures(
    docs: DataFrame, masks: Sequence[str] = NON_FIGURE_PATTERNS
) -> DataFrame:
    """Mask store codes, dates and years in `text` so their digits are not treated as financial figures."""
    return docs.withColumn("text", mask_text(col("text"), masks))


def extract_numbers(
    docs: DataFrame,
    masks: Sequence[str] = NON_FIGURE_PATTERNS,
    pattern: str = FIGURE_PATTERN,
) -> DataFrame:
    """Explode `text` into one row per figure, with `figure_no`, `token` and `value`. Duplicates are kept."""
    other_columns = [name for name in docs.columns if name != "text"]
    tokens = posexplode(extract_figure_tokens(col("text"), pattern)).alias(
        "index", "token"
    )
    return (
        mask_non_figures(docs, masks)
        .select(*other_columns, tokens)
        .select(
            *other_columns,
            (col("index") + 1).alias("figure_no"),
            "token",
            figure_value(col("token")).alias("value")
        )
    )


def with_figures(docs: DataFrame) -> DataFrame:
    """Add `figures`, the array of values quoted in `text`."""
    return with_pushdown_barrier(
        docs.withColumn("figures", quoted_figures(col("text"))), ["figures"]
    )


def extract_allowed_values(content: Column) -> Column:
    """Extract the numbers in a JSON payload and their absolute values. An unparseable payload allows no values."""
    return with_absolute_values(json_numbers(content))


def with_allowed_values(payloads: DataFrame) -> DataFrame:
    """Replace the JSON `content` with `allowed`, the array returned by `extract_allowed_values`."""
    allowed = extract_allowed_values(col("content"))
    return with_pushdown_barrier(
        payloads.withColumn("allowed", allowed).drop("content"), ["allowed"]
    )


def explode_allowed_values(payloads: DataFrame) -> DataFrame:
    """Return one row per payload and `value` that its commentary may quote."""
    return with_allowed_values(payloads).select(
        "payload_id", explode("allowed").alias("value")
    )


def verify_figures(drafts: DataFrame, tolerance: float = QUOTE_TOLERANCE) -> DataFrame:
    """Check `figures` against `allowed`, adding `numbers_found`, `suspects` (sorted distinct mismatches) and `passed`."""
    unsupported = F.filter(
        array_distinct("figures"),
        lambda value: ~is_within_tolerance(value, col("allowed"), tolerance),
    )
    checked = drafts.withColumns(
        {
            "numbers_found": size("figures").cast("bigint"),
            "suspects": sort_array(unsupported),
        }
    )
    return checked.withColumn("passed", size("suspects") == 0)


def verify_commentaries(
    docs: DataFrame, payloads: DataFrame, tolerance: float = QUOTE_TOLERANCE
) -> DataFrame:
    """Add `payload_found` and the results of `verify_figures` to every document. A document without figures passes.

    Figures are extracted before the join, so the text is shuffled only if it is used downstream.
    """
    allowed_values = with_allowed_values(payloads.select("payload_id", "content"))
    drafts = lookup_join(with_figures(docs), allowed_values, ["payload_id"])
    return verify_figures(
        drafts.withColumn("payload_found", col("allowed").isNotNull()), tolerance
    ).drop("figures", "allowed")


def _find_derivable_values(
    unsupported: DataFrame, allowed_values: DataFrame, tolerance: float
) -> DataFrame:
    """Return the `payload_id` and `value` of unsupported figures close to the sum or difference of two allowed values.

    Given one operand, the other is known to within the tolerance. It is found with an equi-join on binned
    values, which avoids a cross join of each payload's values.
    """

    def to_bin(number: Column) -> Column:
        return rint(number / (4 * tolerance + 1))

    magnitude = F.abs("value")
    first = col("first")
    second = col("second")
    first_operands = (
        lookup_join(
            unsupported.select("payload_id", "value").distinct(),
            allowed_values,
            ["payload_id"],
            "inner",
        )
        .select("payload_id", "value", explode("allowed").alias("first"))
        .filter(first >= 0)
        .withColumn(
            "cell", explode(array(to_bin(magnitude - first), to_bin(magnitude + first)))
        )
    )
    nearby_bins = array_distinct(
        array(to_bin(second - 2 * tolerance), to_bin(second + 2 * tolerance))
    )
    second_operands = (
        allowed_values.select("payload_id", explode("allowed").alias("second"))
        .filter(second >= 0)
        .withColumn("cell", explode(nearby_bins))
    )
    is_derivable = (F.abs(magnitude - (first + second)) <= tolerance) | (
        F.abs(magnitude - F.abs(first - second)) <= tolerance
    )
    matches = first_operands.join(second_operands, ["payload_id", "cell"]).filter(
        (first != second) & is_derivable
    )
    return matches.select("payload_id", "value").distinct()


def unsupported_numbers(
    docs: DataFrame, payloads: DataFrame, tolerance: float = QUOTE_TOLERANCE
) -> DataFrame:
    """Return every unsupported figure with the nearest allowed value and a likely `cause`.

    The cause is `no_payload`, `wrong_sign`, `derived` (the sum or difference of two allowed values) or `unexplained`.
    """
    allowed_values = materialize(
        with_allowed_values(payloads.select("payload_id", "content"))
    )
    figures = lookup_join(
        extract_numbers(docs.select("doc_id", "payload_id", "text")),
        allowed_values,
        ["payload_id"],
    )
    value, allowed = col("value"), col("allowed")
    unsupported = materialize(
        figures.filter(~is_within_tolerance(value, allowed, tolerance))
    )
    derived = _find_derivable_values(unsupported, allowed_values, tolerance).withColumn(
        "derived", lit(True)
    )
    distances = transform(
        allowed,
        lambda candidate: struct(F.abs(value - candidate), candidate.alias("other")),
    )
    cause = (
        when(allowed.isNull() | (size(allowed) == 0), "no_payload")
        .when(is_within_tolerance(-value, allowed, tolerance), "wrong_sign")
        .when(col("derived"), "derived")
        .otherwise("unexplained")
    )
    return lookup_join(unsupported, derived, ["payload_id", "value"]).select(
        "doc_id",
        "figure_no",
        "payload_id",
        "token",
        "value",
        array_min(distances)["other"].alias("nearest_allowed"),
        cause.alias("cause"),
    )


def release_commentaries(docs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Select the latest draft per payload that passes verification and quotes a figure, even if a later one fails."""
    is_eligible = col("passed") & (col("numbers_found") > 0)
    draft_summary = (
        verify_commentaries(docs, payloads)
        .groupBy("payload_id")
        .agg(
            count("*").alias("drafts"),
            count_if(~col("passed")).alias("rejected_drafts"),
            F.max(when(is_eligible, struct("written_at", "doc_id", "text"))).alias(
                "chosen"
            ),
        )
    )
    status = when(col("chosen").isNotNull(), "released").when(
        col("drafts") == 0, "no_draft"
    )
    return (
        payloads.select("payload_id", "unit_code")
        .join(draft_summary, "payload_id", "left")
        .fillna(0, ["drafts", "rejected_drafts"])
        .select(
            "payload_id",
            "unit_code",
            "drafts",
            "rejected_drafts",
            col("chosen.doc_id").alias("released_doc_id"),
            col("chosen.text").alias("released_text"),
            status.otherwise("blocked").alias("status"),
        )
    )

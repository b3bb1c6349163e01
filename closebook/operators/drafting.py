"""Generate commentary from payloads, with a template fallback that always passes figure verification."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pandas_udf,
    raise_error,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from closebook.functions.figures import format_figure
from closebook.functions.periods import is_period
from closebook.operators.commentary import (
    verify_figures,
    with_allowed_values,
    with_figures,
)
from closebook.schemas import PAYLOAD

# Takes a batch of prompts and returns one completion per prompt. Runs on the executors.
LanguageModel = Callable[[Sequence[str]], Sequence[str | None]]

INSTRUCTIONS = (
    "Write a short management commentary in Vietnamese on the month-end figures below. Amounts are millions "
    "of VND. Quote only figures that appear below and never work out new ones. Group thousands with a point "
    "and mark decimals with a comma.\n"
)

# Sentences of the template commentary, as (prefix, payload field, unit suffix).
_SENTENCE_TEMPLATES = (
    ("Doanh thu thực tế đạt ", "revenue.actual_m", " triệu đồng."),
    ("Doanh thu theo ngân sách là ", "revenue.budget_m", " triệu đồng."),
    ("Doanh thu chênh lệch ", "revenue.var_m", " triệu đồng."),
    ("Tỷ lệ chênh lệch doanh thu là ", "revenue.var_pct", "%."),
    ("Biên lợi nhuận gộp đạt ", "gross_margin_pct.actual", "%."),
    ("EBIT đạt ", "ebit.actual_m", " triệu đồng."),
    ("EBIT chênh lệch ", "ebit.var_m", " triệu đồng."),
    ("Hiệu ứng lượng là ", "revenue_bridge.volume_effect_m", " triệu đồng."),
    ("Hiệu ứng giá là ", "revenue_bridge.price_effect_m", " triệu đồng."),
)


def _payload_json() -> Column:
    return to_json(struct(*PAYLOAD))


def _render_template() -> Column:
    """Render the template commentary. Sentences with a null figure evaluate to null and are omitted."""
    period = col("period")
    heading = when(
        is_period(period), regexp_replace(period, "(.{4})-0?(.+)", "Kết quả kỳ $2/$1.")
    )
    sentences = (
        concat(
            lit(prefix), format_figure(col(field), 1 if "%" in unit else 0), lit(unit)
        )
        for prefix, field, unit in _SENTENCE_TEMPLATES
    )
    return concat_ws(" ", heading, *sentences)


def _verified(payloads: DataFrame, text: Column) -> DataFrame:
    drafts = payloads.withColumns({"text": text, "content": _payload_json()})
    return verify_figures(with_figures(with_allowed_values(drafts))).select(
        *payloads.columns, "text", "figures", "passed"
    )


def build_template_commentaries(payloads: DataFrame) -> DataFrame:
    """Add the template `text`, its extracted `figures` and the `passed` flag to each payload.

    A verification failure indicates a bug in the template, so it fails the job.
    """
    verified_text = when(col("passed"), col("text")).otherwise(
        raise_error("a plain text failed verification")
    )
    return _verified(payloads, _render_template()).withColumn("text", verified_text)


def draft_commentaries(
    payloads: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Add a verified `text` and `drafted_by` (`model` or `template`) to each payload.

    The model receives the `prompt` column. Its draft is used if it quotes at least one figure and all quoted
    figures are in the payload. Otherwise, or if no model is given, the template commentary is used.
    """
    with_prompts = payloads.withColumn(
        "prompt", concat(lit(INSTRUCTIONS), _payload_json())
    )
    if model is None:
        return build_template_commentaries(
            with_prompts.withColumn("drafted_by", lit("template"))
        )

    @pandas_udf("string")
    def generate_drafts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for prompts in batches:
            yield pd.Series(model(prompts.tolist()), dtype=object)

    model_drafts = _verified(
        with_prompts, generate_drafts.asNondeterministic()("prompt")
    )
    is_valid = col("passed") & (size("figures") > 0)
    selected_drafts = model_drafts.select(
        *with_prompts.columns,
        when(is_valid, "model").otherwise("template").alias("drafted_by"),
        when(is_valid, col("text")).alias("draft"),
    )
    return _verified(selected_drafts, coalesce("draft", _render_template())).drop(
        "draft"
    )

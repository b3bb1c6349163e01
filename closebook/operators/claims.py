"""Validate each commentary figure against the specific metric or store it is attributed to.

Each clause is tokenized into figures, store codes and glossary terms. Each figure is assigned an owner (a
metric or a store), its candidate measures, and the directions stated before or after it. The figure is then
compared with only those payload fields, and the directions with the owner's variance (actual minus budget).
"""

import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exists,
    get,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from closebook.functions.figures import is_within_tolerance
from closebook.functions.text import full_match
from closebook.glossary import VIETNAMESE, Glossary, unicode_variants
from closebook.operators.payloads import SECTIONS, STORE_LISTS
from closebook.rules import QUOTE_TOLERANCE, UNASSIGNED
from closebook.scaling.frames import with_pushdown_barrier, repartition_by_size
from closebook.scaling.joins import lookup_join

_STORE_PATTERN = rf"(?i:(?:ST|HQ)-[0-9]+|{UNASSIGNED})"
_YEAR_PATTERN = r"(?:19|20)[0-9]{2}(?!\s*tri)"
_FIGURE_PATTERN = r"[-+−]?[0-9]+(?:[.,][0-9]+)*+%?"
_VIETNAMESE_FIGURE_PATTERN = r"[-+−]?[0-9]+(?:\.[0-9]{3})*+(?:,[0-9]+)?%?"
_SENTENCE_END_PATTERN = r"[.!?](?![0-9])|\n"
_CLAUSE_END_PATTERN = r",(?![0-9])|;"

# The window functions sort a task's tokens several times, using about 100 times the size of the input text.
_TEXT_BYTES_PER_TASK = 2 * 2**20
# The payload join sorts only the figures, and only once.
_TEXT_BYTES_PER_JOIN_TASK = 8 * 2**20

_STORE_METRIC = "store_var_m"
_METRIC_FIELD_PATHS = {
    column: f"{section}.{field}"
    for section, names in SECTIONS.items()
    for field, column in names.items()
}


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches any Unicode variant of the phrases, trying the longest first."""
    forms = sorted(
        {form for phrase in phrases for form in unicode_variants(phrase)},
        key=lambda text: (-len(text), text),
    )
    return "|".join(r"\s+".join(map(re.escape, form.split())) for form in forms)


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def _repartition_texts(docs: DataFrame) -> DataFrame:
    """Repartition by `doc_id` to bound task size. All windows use the same key, so tokens are not reshuffled."""
    return repartition_by_size(
        docs.select("doc_id", "payload_id", "text"),
        ["doc_id"],
        _total_text_bytes(docs),
        _TEXT_BYTES_PER_TASK,
    )


def _tokenize(docs: DataFrame, glossary: Glossary) -> DataFrame:
    """Return one row per term, store code and figure, with its glossary fields, `sentence`, `clause` and `position`.

    `unknown_opening` flags a clause that starts with words that are neither terms nor connectives.
    """
    date_pattern = rf"(?iU)\b(?:(?:{_build_phrase_pattern(['tháng'])})\s+[0-9]{{1,2}}|[0-9]{{1,2}}/[0-9]{{4}}|(?<!-){_YEAR_PATTERN})\b"
    token_pattern = rf"(?iU)(?<!\w)(?=\w)(?:{_STORE_PATTERN}|{_build_phrase_pattern(glossary.terms)})(?!\w)|{_FIGURE_PATTERN}"
    connective_pattern = (
        rf"(?iU)(?<!\w)(?:{_build_phrase_pattern(glossary.connectives)})(?!\w)"
    )
    sentences = posexplode(
        split(regexp_replace("text", date_pattern, " "), _SENTENCE_END_PATTERN)
    ).alias("sentence", "words")
    clauses = docs.select("doc_id", "payload_id", sentences).select(
        "doc_id",
        "payload_id",
        "sentence",
        posexplode(split("words", _CLAUSE_END_PATTERN)).alias("clause", "words"),
    )
    prefix = regexp_replace(split("words", token_pattern, 2)[0], connective_pattern, "")
    clauses = with_pushdown_barrier(
        clauses.withColumn("unknown_opening", prefix.rlike(r"\p{L}")),
        ["unknown_opening"],
    )
    matches = posexplode(regexp_extract_all("words", lit(token_pattern), 0)).alias(
        "position", "token"
    )
    tokens = clauses.select("*", matches).drop("words")

    # The glossary is a Python object, so it is small enough to broadcast.
    term_rows = {
        form: (form, subject, list(measures or ()) or None, direction, side)
        for phrase, (subject, measures, direction, side) in glossary.terms.items()
        for form in unicode_variants(phrase)
    }
    terms = docs.sparkSession.createDataFrame(
        term_rows.values(),
        "term string, subject string, measures array<string>, direction int, side string",
    )
    token = col("token")
    normalized = tokens.withColumn(
        "term", regexp_replace(lower(token), r"(?U)\s+", " ")
    )
    return normalized.join(broadcast(terms), "term", "left").withColumns(
        {
            "is_figure": full_match(token, _FIGURE_PATTERN),
            "store": when(full_match(token, _STORE_PATTERN), upper(token)),
        }
    )


def _attach_figure_context(tokens: DataFrame) -> DataFrame:
    """Return the figure tokens with the terms that apply to each. All windows are partitioned by document.

    The `owner` is the store or subject named in the clause. A clause without one inherits it from the preceding
    or following context, unless it starts with words outside the glossary. Where the owner is ambiguous,
    `other_owner` holds the fallback. A direction with no figure after it applies to the preceding figure.
    """
    order_cols = ("sentence", "clause", "position")
    asc_window, desc_window = (
        Window.partitionBy("doc_id").orderBy(*map(sort_fn, order_cols))
        for sort_fn in (asc, desc)
    )
    sentence_scope = ["sentence"]
    clause_scope = ["sentence", "clause"]
    figure_scope = ["sentence", "clause", "figure_no"]

    def last_in_scope(
        column: str | Column, scope: list[str], window: WindowSpec
    ) -> Column:
        """Return the last non-null value in this token's `scope`. A window per scope would need an extra sort."""
        current_scope = struct(*scope)
        scoped_value = struct(
            current_scope.alias("span"),
            (col(column) if isinstance(column, str) else column).alias("cue"),
        )
        latest = last(when(isnotnull(column), scoped_value), ignorenulls=True).over(
            window
        )
        return when(latest["span"] == current_scope, latest["cue"])

    forward_fill = partial(last_in_scope, window=asc_window)
    backward_fill = partial(last_in_scope, window=desc_window)
    entity = coalesce("store", "subject")
    with_lookahead = tokens.withColumns(
        {
            "next_in_clause": backward_fill(entity, clause_scope),
            "next_in_sentence": backward_fill(entity, sentence_scope),
            "dangles": backward_fill(
                when(col("is_figure"), True), clause_scope
            ).isNull(),
        }
    )
    numbered = with_lookahead.withColumns(
        {
            "figures_so_far": count_if("is_figure").over(asc_window).cast("int"),
            # A term that also specifies a measure only implies its subject, so it does not set the topic.
            "topic": last(
                when(isnull("measures"), col("subject")), ignorenulls=True
            ).over(asc_window),
        }
    ).withColumn("figure_no", col("figures_so_far") + (~col("is_figure")).cast("int"))
    clause_owner = coalesce(
        forward_fill("store", figure_scope),
        forward_fill(entity, clause_scope),
        "next_in_clause",
    )
    inherits_owner = clause_owner.isNull() & ~col("unknown_opening")
    nearest_owner = coalesce(
        forward_fill(entity, sentence_scope), "next_in_sentence", "topic"
    )
    with_owner = numbered.withColumns(
        {
            "owner": when(inherits_owner, nearest_owner).otherwise(clause_owner),
            "other_owner": when(inherits_owner, col("next_in_sentence")).when(
                clause_owner.isNotNull(), col("topic")
            ),
            "measures": forward_fill("measures", figure_scope),
            "side": forward_fill("side", sentence_scope),
        }
    )
    claim = when(col("direction").isNotNull(), struct("owner", "direction"))
    leading_claim = forward_fill(claim, ["sentence", "figure_no"])
    trailing_claim = backward_fill(
        when(col("dangles"), claim), ["sentence", "figures_so_far"]
    )
    return with_owner.withColumn(
        "directions", array(leading_claim, trailing_claim)
    ).filter("is_figure")


def _candidate_metrics(owner: Column) -> Column:
    """Return the candidate payload fields for a figure of `owner`. Defaults to actual, plus variance if signed."""
    token = col("token")
    default_measures = when(token.rlike("^[-+−]"), lit(["actual", "var"])).otherwise(
        lit(["actual"])
    )

    def build_candidate(measure: Column) -> Column:
        metric = (
            when(full_match(owner, _STORE_PATTERN), _STORE_METRIC)
            .when(owner.endswith("_effect"), concat(owner, lit("_m")))
            .when(owner == "margin", concat(lit("margin_"), measure, lit("_pct")))
            .when(token.endswith("%"), concat(owner, lit("_var_pct")))
            .otherwise(concat(owner, lit("_"), measure, lit("_m")))
        )
        return struct(owner.alias("owner"), metric.alias("metric"))

    return transform(coalesce("measures", default_measures), build_candidate)


def extract_claims(docs: DataFrame, glossary: Glossary = VIETNAMESE) -> DataFrame:
    """Return one row per figure with its `readings` (owner and metric, most likely first) and nearby `directions`."""
    token = col("token")
    owner = col("owner")
    other_owner = col("other_owner")
    vietnamese_value = when(
        full_match(token, _VIETNAMESE_FIGURE_PATTERN), translate(token, "−,.%", "-.")
    ).cast("double")
    english_value = translate(token, "−,%", "-").try_cast("double")
    is_explicit = get("directions", 0)["owner"].eqNullSafe(owner) | col(
        "measures"
    ).eqNullSafe(lit(["actual"]))
    fallback_candidates = when(
        ~is_explicit & ~full_match(owner, _STORE_PATTERN) & (other_owner != owner),
        _candidate_metrics(other_owner),
    )
    return _attach_figure_context(_tokenize(_repartition_texts(docs), glossary)).select(
        "doc_id",
        "figure_no",
        "payload_id",
        "token",
        (coalesce(vietnamese_value, english_value) + 0.0).alias("value"),
        english_value.alias("value_in_english"),
        when(token.rlike("^[-−]"), -1).when(token.startswith("+"), 1).alias("sign"),
        concat(_candidate_metrics(owner), coalesce(fallback_candidates, array())).alias(
            "readings"
        ),
        "directions",
        "side",
    )


def _join_payload_facts(
    claims: DataFrame, facts: DataFrame, docs: DataFrame
) -> DataFrame:
    """Join each claim to the `facts` of its payload, using partitions of bounded size.

    Claims compress so well that partitions sized by shuffle bytes would have too many rows to sort. The join key
    includes `doc_id` to avoid skew from payloads with many documents.
    """
    join_keys = ["doc_id", "payload_id"]
    text_bytes = _total_text_bytes(docs)

    def repartition_by_doc(df: DataFrame) -> DataFrame:
        # A struct key makes the join null-safe, because null fields compare as equal.
        return repartition_by_size(
            df.withColumn("_text", struct(*join_keys)),
            ["_text"],
            text_bytes,
            _TEXT_BYTES_PER_JOIN_TASK,
        )

    doc_facts = lookup_join(docs.select(*join_keys).distinct(), facts, ["payload_id"])
    return (
        repartition_by_doc(claims)
        .join(repartition_by_doc(doc_facts).drop(*join_keys), "_text", "left")
        .drop("_text")
    )


def check_claims(
    docs: DataFrame,
    payloads: DataFrame,
    glossary: Glossary = VIETNAMESE,
    tolerance: float = QUOTE_TOLERANCE,
) -> DataFrame:
    """Return one row per quoted figure, with the `expected` value of its metric and a `verdict`.

    `payloads` must be parsed and include their `allowed` values. A figure that is in the payload but misreported is
    `wrong_metric`, `wrong_store`, `wrong_direction` or `wrong_notation` (English separators). The other verdicts are
    `confirmed`, `no_payload`, `unsupported` (not in the payload) and `unattributed` (not attributed to a store or
    payload metric).
    """
    values = array(*(col(path).cast("double") for path in _METRIC_FIELD_PATHS.values()))
    figures = map_from_arrays(lit(list(_METRIC_FIELD_PATHS)), values).alias("figures")
    facts = payloads.select("payload_id", "readable", "allowed", figures, *STORE_LISTS)
    owner, metric, expected, direction = map(
        col, ("owner", "metric", "expected", "direction")
    )

    def get_metric_value(field: Column | str) -> Column:
        return try_element_at("figures", lit(field))

    def get_store_variance(list_name: str, store: Column) -> Column:
        return get(F.filter(list_name, lambda entry: entry["store"] == store), 0)[
            "var_m"
        ]

    def matches_magnitude(figure: Column, value_col: str = "value") -> Column:
        return F.abs(F.abs(value_col) - F.abs(figure)) <= tolerance

    def with_expected(candidate: Column) -> Column:
        store_variances = (
            get_store_variance(name, candidate["owner"]) for name in STORE_LISTS
        )
        return candidate.withField(
            "expected",
            coalesce(get_metric_value(candidate["metric"]), *store_variances),
        )

    claims = _join_payload_facts(extract_claims(docs, glossary), facts, docs)
    claims = claims.withColumn("readings", transform("readings", with_expected))
    matching_candidates = F.filter(
        "readings", lambda candidate: matches_magnitude(candidate["expected"])
    )
    claimed_directions = F.filter("directions", lambda claim: claim["owner"] == owner)[
        "direction"
    ]
    claims = claims.select(
        "*", inline(F.slice(concat(matching_candidates, "readings"), 1, 1))
    ).withColumns(
        {
            "said": claimed_directions,
            "direction": coalesce(get(claimed_directions, 0), "sign"),
            "store": when(metric == _STORE_METRIC, owner),
        }
    )

    is_actual_or_budget = metric.rlike("_(actual|budget)_")
    margin_variance = get_metric_value("margin_actual_pct") - get_metric_value(
        "margin_budget_pct"
    )
    variance = when(~is_actual_or_budget, expected).when(
        owner == "margin", margin_variance
    )
    variance = variance.otherwise(get_metric_value(concat(owner, lit("_var_m"))))
    claimed_list_variances = [
        when(col("side") == side, get_store_variance(name, owner))
        for name, side in STORE_LISTS.items()
    ]
    is_contradicted = (
        exists("said", lambda claimed: claimed * variance < 0)
        | (coalesce("sign", is_actual_or_budget.cast("int")) * expected < 0)
        | (
            col("store").isNotNull()
            & col("side").isNotNull()
            & coalesce(*claimed_list_variances).isNull()
        )
    )
    verdict = (
        when(~col("readable").eqNullSafe(True), "no_payload")
        .when(matches_magnitude(expected) & is_contradicted, "wrong_direction")
        .when(
            matches_magnitude(expected)
            & full_match(col("token"), _VIETNAMESE_FIGURE_PATTERN),
            "confirmed",
        )
        .when(matches_magnitude(expected, "value_in_english"), "wrong_notation")
        .when(
            ~is_within_tolerance(F.abs("value"), col("allowed"), tolerance),
            "unsupported",
        )
        .when(col("store").isNotNull(), "wrong_store")
        .when(metric.isin(*_METRIC_FIELD_PATHS), "wrong_metric")
        .otherwise("unattributed")
    )
    return claims.select(
        "doc_id",
        "figure_no",
        "payload_id",
        "token",
        "value",
        "metric",
        "store",
        when(direction < 0, "down").when(direction > 0, "up").alias("direction"),
        "expected",
        verdict.alias("verdict"),
    )

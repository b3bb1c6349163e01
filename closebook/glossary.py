"""Glossary of financial reporting phrases, used to interpret nearby figures."""

import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple


class PhraseMeaning(NamedTuple):
    """The meaning of a phrase. Fields that the phrase does not specify are empty.

    `subject` is the metric name. `measures` lists what a following figure can represent: `actual`, `budget` or `var`.
    `direction` is -1 for below budget and 1 for above. `side` marks the start of a list of `miss` or `beat` stores.
    """

    subject: str | None = None
    measures: Sequence[str] = ()
    direction: int | None = None
    side: str | None = None


class Glossary(NamedTuple):
    """`terms` mapped to their meanings, and `connectives` that can start a clause without being its subject."""

    terms: Mapping[str, PhraseMeaning]
    connectives: Sequence[str]

    def with_terms(self, terms: Mapping[str, PhraseMeaning]) -> "Glossary":
        """Return a copy with `terms` added, overriding existing entries for the same phrases."""
        new_terms = {
            unicodedata.normalize("NFC", phrase.lower()): meaning
            for phrase, meaning in terms.items()
        }
        return self._replace(terms={**self.terms, **new_terms})


def unicode_variants(phrase: str) -> set[str]:
    """Return the NFC and NFD forms of the phrase, lower-cased and with whitespace collapsed."""
    return {
        unicodedata.normalize(form, " ".join(phrase.lower().split()))
        for form in ("NFC", "NFD")
    } - {""}


_BUDGET_TERMS = ("ngân sách", "kế hoạch", "mục tiêu", "dự toán")


def _build_budget_phrases(*prefixes: str) -> list[str]:
    return [
        f"{prefix} {budget_term}"
        for prefix in prefixes
        for budget_term in _BUDGET_TERMS
    ]


def _map_phrases(phrases: Iterable[str], **meaning) -> dict[str, PhraseMeaning]:
    return dict.fromkeys(phrases, PhraseMeaning(**meaning))


_BELOW_TERMS = ("thấp hơn", "kém", "hụt", "dưới", "chưa đạt", "không đạt")
_ABOVE_TERMS = ("cao hơn", "nhỉnh hơn", "vượt", "trên")

VIETNAMESE = Glossary(
    terms={
        **_map_phrases(["doanh thu", "doanh số", "tiền bán hàng"], subject="revenue"),
        **_map_phrases(
            ["biên lợi nhuận gộp", "lợi nhuận gộp", "lãi gộp", "biên gộp"],
            subject="margin",
        ),
        **_map_phrases(
            ["ebit", "lãi hoạt động", "lợi nhuận hoạt động"], subject="ebit"
        ),
        **_map_phrases(
            ["hiệu ứng lượng", "sản lượng", "số món bán ra"], subject="volume_effect"
        ),
        **_map_phrases(["hiệu ứng giá", "đơn giá", "giá bán"], subject="price_effect"),
        **_map_phrases(
            ["thực tế", "đạt", "ghi", "khép lại với", "dừng ở", "ở mức"],
            measures=["actual"],
        ),
        **_map_phrases(_BUDGET_TERMS, measures=["budget"]),
        **_map_phrases(
            ["chênh", "lệch", *_build_budget_phrases("lệch", "cách")], measures=["var"]
        ),
        **_map_phrases(
            _build_budget_phrases("khoảng cách với"),
            subject="revenue",
            measures=["var"],
        ),
        **_map_phrases(["giảm", "hụt", "thiếu"], measures=["var"], direction=-1),
        **_map_phrases(["tăng", "vượt"], measures=["var"], direction=1),
        **_map_phrases(["giảm còn", "giảm xuống"], measures=["actual"], direction=-1),
        **_map_phrases(["tăng lên"], measures=["actual"], direction=1),
        # A budget comparison can be followed by either the budget amount or the variance.
        **_map_phrases(_build_budget_phrases("so với"), measures=["budget", "var"]),
        **_map_phrases(
            ["thấp hơn", *_build_budget_phrases(*_BELOW_TERMS)],
            measures=["budget", "var"],
            direction=-1,
        ),
        **_map_phrases(
            ["cao hơn", *_build_budget_phrases(*_ABOVE_TERMS)],
            measures=["budget", "var"],
            direction=1,
        ),
        **_map_phrases(["cần ghé thăm", "kém nhất"], side="miss"),
        **_map_phrases(["điểm sáng", "tốt nhất"], side="beat"),
    },
    connectives=(
        "và",
        "còn",
        "nhưng",
        "với",
        "hay",
        "là",
        "tức",
        "nghĩa",
        "như vậy",
        "trong khi",
        "tương đương",
    ),
)

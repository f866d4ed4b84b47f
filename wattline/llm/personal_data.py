"""Detect and mask personal data (PII).

Regular expressions find candidate spans, validators check them, and context keywords adjust their
scores. Everything runs in one projection with no shuffle, and no step is quadratic in text length.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.binding import bind
from wattline.llm import checksums
from wattline.llm.columns import document_id, document_text

CONTEXT_BEFORE = 48
CONTEXT_AFTER = 24
CONTEXT_BOOST_POINTS = 35
CONTEXT_PENALTY_POINTS = 30


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``trigger`` is a cheap prefilter regex that must match within every match of ``pattern``; texts
    without it are skipped. A validated match starts at ``points`` out of 100. Nearby ``support``
    keywords raise the score and ``doubt`` keywords lower it. ``base`` kinds are always reported,
    regardless of score.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    points: int
    support: str
    doubt: str = "order|invoice|tracking|serial|sku|isbn"
    base: bool = False


# Possessive quantifiers and lookbehinds keep matching linear and avoid JVM stack overflows.
RECOGNIZERS = (
    Recognizer(
        "email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=None,
        points=80,
        support="e-?mail|mail|contact|write",
        doubt="git|ssh|npm",
        base=True,
    ),
    Recognizer(
        "ip",
        trigger="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=checksums.is_ip_address,
        points=60,
        support="ip|address|host|client|server|login",
        doubt="version|release|build|section",
        base=True,
    ),
    Recognizer(
        "card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        confirm=checksums.is_card_number,
        points=60,
        support="card|credit|debit|visa|mastercard|amex|cvv",
        base=True,
    ),
    Recognizer(
        "phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        confirm=lambda match: checksums.has_digit_count(match, 9, 15),
        points=65,
        support="phone|telephone|tel|mobile|call|fax",
        base=True,
    ),
    Recognizer(
        "iban",
        trigger="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9][A-Z0-9]{0,2})?)\b",
        confirm=checksums.is_iban,
        points=85,
        support="iban|account|bank|transfer",
    ),
    Recognizer(
        "routing_number",
        trigger="[0-9]",
        pattern=r"(?<![\w.+-])[0-9]{9}(?![\w-])",
        confirm=checksums.is_routing_number,
        points=25,
        support="routing|aba|wire",
    ),
    Recognizer(
        "ssn",
        trigger="[0-9]",
        pattern=r"(?<![\w+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=checksums.is_social_security_number,
        points=50,
        support="ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        trigger="[0-9]",
        pattern=r"(?<![\w.+-])(?<![0-9]\x20)"
        r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
        confirm=None,
        points=35,
        support="phone|telephone|tel|mobile|call|fax",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and ``masked_text`` for each document.

    A span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``,
    ``score`` (0 to 1) and ``base``. Spans are sorted by start, then by ``recognizers`` order. Each
    kind uses the leftmost non-overlapping matches; a match that fails validation is dropped without
    a retry. Spans of different kinds may overlap, in which case the first span's mask covers them.

    Null and empty texts produce no spans and an empty masked text. Rows are processed
    independently, so null or duplicate ids are allowed.
    """
    text = F.col("text")
    triggers = sorted({recognizer.trigger for recognizer in recognizers})
    df = documents.select(document_id(), document_text().alias("text"))
    df = df.withColumn(
        "triggered", F.array(*(text.rlike(trigger) for trigger in triggers))
    )

    def find_spans(rank: int, recognizer: Recognizer) -> Column:
        is_triggered = F.col("triggered")[triggers.index(recognizer.trigger)]
        return F.when(
            is_triggered, _find_validated_spans(text, recognizer, rank)
        ).otherwise(F.array())

    candidates = F.concat(
        *(find_spans(rank, rec) for rank, rec in enumerate(recognizers))
    )
    accepted = F.filter(
        candidates, lambda span: span["base"] | (span["score"] >= min_score)
    )
    spans = F.transform(F.sort_array(accepted), lambda span: span.dropFields("rank"))
    return df.withColumn("spans", spans).select(
        "doc_id", "spans", _mask_spans(text, F.col("spans")).alias("masked_text")
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one span per match, with null for matches that fail validation.

    Offsets are computed from the cumulative lengths of the matches and the gaps around them.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            span = F.struct(
                (end - F.length(matches[index])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, _extract_context(gaps, index)).alias("score"),
                F.lit(recognizer.base).alias("base"),
            )
            validator = recognizer.confirm
            return F.when(validator(matches[index]), span) if validator else span

        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(
            _prefix_scan(lengths, lambda acc, length: acc + length), build_span
        )

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0).alias("matches"),
        F.split(text, recognizer.pattern).alias("gaps"),
    )
    return bind(parts, build_spans)


def _extract_context(gaps: Column, index: Column) -> Column:
    """Return the text around a match, looking past two earlier matches to handle number lists."""
    before = F.concat_ws(" ", *(F.get(gaps, index - lag) for lag in (2, 1, 0)))
    after = F.substring(gaps[index + 1], 1, CONTEXT_AFTER)
    return F.concat_ws(" ", F.substring(before, -CONTEXT_BEFORE, CONTEXT_BEFORE), after)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{keywords})s?\b").cast("int")

    adjustment = CONTEXT_BOOST_POINTS * has_keyword(
        recognizer.support
    ) - CONTEXT_PENALTY_POINTS * has_keyword(recognizer.doubt)
    return (
        F.greatest(F.lit(0), F.least(F.lit(100), recognizer.points + adjustment)) / 100
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``<KIND>``.

    The text is sliced as fixed-width UTF-32 to avoid scanning from the start for each offset.
    """

    def apply_masks(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded_slice = F.substring(
                inputs["wide"], start * 4 + 1, (end - start) * 4
            )
            return F.decode(
                F.concat(F.lit(codecs.BOM_UTF32_BE), encoded_slice), "UTF-32"
            )

        def mask_segment(span: Column, index: Column) -> Column:
            offset = F.coalesce(F.get(inputs["reach"], index - 1), F.lit(0))
            mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= offset,
                F.concat(slice_text(offset, span["start"]), mask),
            )

        suffix = slice_text(F.element_at(inputs["reach"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

    inputs = F.struct(
        F.encode(F.make_valid_utf8(text), "UTF-32").alias("wide"),
        _prefix_scan(spans["end"], F.greatest).alias("reach"),
    )
    return F.when(F.size(spans) == 0, text).otherwise(bind(inputs, apply_masks))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so values are processed in blocks of about sqrt(n) elements.
    """

    def scan(block: Column, initial: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(block, F.array(initial).cast("array<int>"), append_next)

    def split_into_blocks(array: Column) -> Column:
        block_size = F.sqrt(F.size(array)).cast("int") + 1
        block_starts = F.sequence(F.lit(1), block_size * block_size, block_size)
        return F.transform(
            block_starts, lambda start: F.slice(array, start, block_size)
        )

    def scan_and_flatten(blocks: Column) -> Column:
        def reduce_block(block: Column) -> Column:
            return F.aggregate(
                block, F.lit(0), lambda left, right: combine(left, right)
            )

        def scan_block(block: Column, prefix: Column) -> Column:
            return F.slice(scan(block, prefix), 2, F.size(block))

        prefixes = F.slice(
            scan(F.transform(blocks, reduce_block), F.lit(0)), 1, F.size(blocks)
        )
        return F.flatten(F.zip_with(blocks, prefixes, scan_block))

    return bind(bind(values, split_into_blocks), scan_and_flatten)

"""Find text spans by regex and redact them using built-in Spark functions.

A span is a struct of `start`, `kind` and `end`, with zero-based code point offsets and an exclusive
end. Runtime is roughly linear in the text length, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spans with the same start offset are sorted in this order.
PII_TYPES = ("email", "ip", "card", "phone", "identifier")

# PII patterns. The lookbehinds and possessive quantifiers do not change the matches. They stop
# Java's regex engine from rescanning a long run at every character and recursing once per digit.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CARD_DIGITS = (14, 19)
PHONE_DIGITS = (10, 15)

_IP_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_UTF32_MARK = "\ufeff".encode("utf-32-be")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. In lambdas, Spark re-evaluates it per use."""
    return F.transform(F.array(value), func)[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches with `start`, `end`, `value` and adjacent gaps."""

    def build_matches(values: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(end_deltas, lambda left, right: left + right),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = bind_once(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty
    )


def span(start: Column, kind: str, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))


def find_base_pii_spans(text: Column) -> Column:
    """Return sorted email, IP address, card and phone spans, or an empty array for null text.

    Each PII type is matched independently, so spans of different types may overlap. Matches that
    fail validation are dropped without trying a shorter match.
    """
    spans_by_type = [
        _find_valid_spans(
            text, "email", EMAIL, text.contains("@"), lambda _: F.lit(True)
        ),
        _find_valid_spans(text, "ip", IP, text.contains("."), _is_ip),
        _find_valid_spans(text, "card", CARD, F.lit(True), _is_card),
        _find_valid_spans(text, "phone", PHONE, text.contains("+"), _is_phone),
    ]
    return F.when(text.rlike("[0-9@]"), sort_spans(F.concat(*spans_by_type))).otherwise(
        F.array()
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, then by `PII_TYPES` order."""
    type_order = F.lit(list(PII_TYPES))
    keyed_spans = F.transform(
        spans,
        lambda s: F.struct(
            s.start, F.array_position(type_order, s.kind), s.alias("span")
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted `spans` with `[KIND]`. Overlapping spans share one placeholder."""

    def build_redacted_text(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_MARK), chunk), "UTF-32")

        def render_segment(current_span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(current_span.kind), F.lit("]"))
            return F.when(
                current_span.start >= previous_end,
                F.concat(slice_text(previous_end, current_span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    # UTF-32 is fixed-width, so it can be sliced by code point without rescanning from the start.
    utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    redacted = bind_once(
        utf32,
        lambda encoded: bind_once(
            running_max_ends, lambda max_ends: build_redacted_text(encoded, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a non-empty array (Hillis and Steele, 1986)."""

    def apply_step(acc: Column, step: Column) -> Column:
        lag = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: F.when(i >= lag, combine(acc[i - lag], x)).otherwise(x)
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array)).cast("int"))
        return F.aggregate(steps, array, apply_step)

    return bind_once(values, scan)


def _find_valid_spans(
    text: Column,
    kind: str,
    pattern: str,
    may_match: Column,
    is_valid: Callable[[Column], Column],
) -> Column:
    valid_matches = F.filter(
        find_matches(text, pattern), lambda match: is_valid(match.value)
    )
    spans = F.transform(valid_matches, lambda match: span(match.start, kind, match.end))
    return F.when(may_match, spans).otherwise(F.array())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^(?:{_IP_OCTET}\.){{3}}{_IP_OCTET}$")


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(*PHONE_DIGITS)


def _is_card(value: Column) -> Column:
    """Validate a card number's digit count and Luhn checksum."""
    doubled_digit_sums = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), "").cast("array<int>"),
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(doubled_digit_sums[digit]),
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(*CARD_DIGITS), passes_luhn
    ).otherwise(False)

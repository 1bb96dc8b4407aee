"""Extract candidate PII spans from text and validate them to identify high-confidence matches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    conv,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from cutline.llm.arrays import exclusive_scan, let

CONTEXT_CHARS = 40
# English, German, Spanish and French honorifics. They precede a name and are excluded from its span.
HONORIFICS = "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
NAME_PART_PATTERN = (
    rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{'|'.join(HONORIFICS.split())})"
)

# Possessive quantifiers and lookbehinds do not change what these match. They keep matching linear and avoid stack
# overflows on very long runs of digits or letters.
HIGH_CONFIDENCE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
AMBIGUOUS_PATTERNS = {
    "number": r"[(0-9](?<![\w(.+-].)[0-9](?:[0-9]|\)? ?[.-]?(?=[0-9])(?<![0-9])){5,24}+(?!\w)",
    "iban": r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "secret": r"[\w-](?<![\w-].)[\w-]{19,}+",
    "name": rf"{NAME_PART_PATTERN}(?: {NAME_PART_PATTERN}){{1,3}}+",
    "address": r"[0-9](?<!\w.)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
}
PATTERNS = HIGH_CONFIDENCE_PATTERNS | AMBIGUOUS_PATTERNS
PII_KINDS = tuple(PATTERNS)
# Pre-filter: skip a kind's regex when the text does not contain this character.
REQUIRED_CHARACTER = {"email": "@", "phone": "+"}


def find_candidates(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each PII kind in a non-null text.

    Each match is a struct of ``kind``, ``start`` (in code points), ``value`` and ``before`` (the preceding context).
    """

    def find_matches(kind: str, pattern: str) -> Column:
        split_text = when(
            text.contains(REQUIRED_CHARACTER.get(kind, "")), split(text, pattern)
        )

        def with_values(gaps: Column) -> Column:
            values = regexp_extract_all(text, lit(pattern), 0).alias("values")
            return when(
                size(gaps) > 1,
                struct(lit(kind).alias("kind"), gaps.alias("gaps"), values),
            )

        return let(split_text, with_values)

    return flatten(
        transform(
            array_compact(array(*[find_matches(*entry) for entry in PATTERNS.items()])),
            _locate_matches,
        )
    )


def passes_validation(span: Column) -> Column:
    """Return whether a candidate passes its kind's checksum, range or length check, or null if none applies."""
    kind, value = span["kind"], span["value"]
    digits = regexp_replace(value, "[^0-9]", "")
    octet_pattern = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        when(kind == "email", True)
        .when(
            kind == "ip", value.rlike(rf"^(?>{octet_pattern}\.){{3}}{octet_pattern}$")
        )
        .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(10, 15))
        .when((kind == "number") & (length(digits) >= 13), _passes_luhn(digits))
        .when(kind == "iban", _passes_mod_97(value))
    )


def is_high_confidence(span: Column) -> Column:
    return span["kind"].isin(*HIGH_CONFIDENCE_PATTERNS) & passes_validation(span)


def _locate_matches(matches: Column) -> Column:
    """Convert matches to spans. Gaps and values alternate, so start offsets follow from their cumulative lengths."""
    gaps, values = matches["gaps"], matches["values"]
    lengths = transform(
        values, lambda value, i: (length(gaps[i]) + length(value)).cast("long")
    )

    def build_spans(offsets: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            start = offsets[i] + length(gaps[i])
            before = right(gaps[i], lit(CONTEXT_CHARS))
            kind = matches["kind"].alias("kind")
            return struct(
                kind, start.alias("start"), value.alias("value"), before.alias("before")
            )

        return transform(values, build_span)

    return let(exclusive_scan(lengths, lambda acc, x: acc + x), build_spans)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )

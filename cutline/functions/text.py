"""Normalise and format names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    format_number,
    get,
    lit,
    lower,
    position,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from cutline.functions.columns import ColumnOrName

# The characters with Unicode's White_Space property.
_UNICODE_SPACE_CODE_POINTS = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, _UNICODE_SPACE_CODE_POINTS))
NON_ASCII_PATTERN = r"[^\x00-\x7F]"
# No character beyond the first two Unicode planes has a decomposition that contains ASCII.
DECOMPOSABLE_CODE_POINTS = range(0x80, 0x20000)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def standardise(text: ColumnOrName) -> Column:
    """Trim and upper-case the text, preserving accents and inner whitespace."""
    return upper(strip(text))


def fold(text: ColumnOrName) -> Column:
    """Build a name matching key by ASCII folding: apply NFKD, drop non-ASCII characters, trim and upper-case.

    Spark has no Unicode normaliser, so this uses precomputed character maps. Most characters map to a single letter
    and are handled by ``translate``; a string is only split up if other non-ASCII characters, such as ligatures, remain.
    """
    single_char_map, multi_char_map = _build_ascii_folding_maps()
    translated = translate(
        text, "".join(single_char_map), "".join(single_char_map.values())
    )
    source_chars = lit("".join(multi_char_map))
    replacements = split(lit("\t".join(["", *multi_char_map.values()])), "\t")

    def fold_segment(segment: Column) -> Column:
        return when(F.ascii(segment) < 0x80, segment).otherwise(
            get(replacements, position(segment, source_chars))
        )

    segments = regexp_extract_all(
        translated, lit(rf"[\x00-\x7F]+|{NON_ASCII_PATTERN}"), 0
    )
    return standardise(array_join(transform(segments, fold_segment), ""))


@cache
def _build_ascii_folding_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Return two maps: one for characters that fold to a single ASCII character, one for those that fold to several."""
    decomposable_chars = filter(
        unicodedata.decomposition, map(chr, DECOMPOSABLE_CODE_POINTS)
    )
    ascii_forms = {
        char: "".join(filter(str.isascii, unicodedata.normalize("NFKD", char)))
        for char in decomposable_chars
    }
    return (
        {char: form for char, form in ascii_forms.items() if len(form) == 1},
        {char: form for char, form in ascii_forms.items() if len(form) > 1},
    )


def to_title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of letters. Unlike ``initcap``, this converts ``O'VEL-SUR`` to ``O'Vel-Sur``."""

    def capitalise(segment: Column) -> Column:
        capitalised = concat(
            upper(substring(segment, 1, 1)), lower(substr(segment, lit(2)))
        )
        return when(segment.rlike(r"\A\p{L}"), capitalised).otherwise(segment)

    return array_join(
        transform(regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0), capitalise), ""
    )


def extract_base_name(name: ColumnOrName) -> Column:
    """Remove the campus or shift suffix, which starts at `` (`` or `` - ``, from a programme name."""
    return strip(substring_index(substring_index(name, " (", 1), " - ", 1))


def format_thousands(count: ColumnOrName, separator: str = ".") -> Column:
    """Format a count with a thousands separator, so that 12345 becomes ``12.345``."""
    return replace(format_number(count, 0), lit(","), lit(separator))

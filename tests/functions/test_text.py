import sys
import unicodedata
from itertools import batched

from cutline.functions.text import (
    extract_base_name,
    fold,
    standardise,
    to_title_case,
    format_thousands,
)


def test_fold_normalises_case_accents_and_surrounding_whitespace(evaluate):
    spellings = ["Ingeniería", " INGENIERIA\t", "ingenieri\u0301a", "\xa0Ingeniería"]
    assert set(evaluate(fold("x"), spellings)) == {"INGENIERIA"}
    assert evaluate(fold("x"), ["Diseño  1ª", "¿?", " ", None]) == [
        "DISENO  1A",
        "?",
        "",
        None,
    ]


def test_fold_matches_nfkd_for_all_decomposable_characters(evaluate):
    characters = filter(unicodedata.decomposition, map(chr, range(sys.maxunicode)))
    texts = [f"<{''.join(batch)}>" for batch in batched(characters, 50)]
    expected = [
        unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode().upper()
        for text in texts
    ]
    assert evaluate(fold("x"), texts) == expected


def test_standardise_preserves_accents_and_inner_whitespace(evaluate):
    assert evaluate(standardise("x"), ["\t ñuño  a\xa0", "", None]) == [
        "ÑUÑO  A",
        "",
        None,
    ]


def test_to_title_case_capitalises_after_any_non_letter(evaluate):
    texts = ["O'VEL-SUR DE X", "ÁREA 2b", "", None]
    assert evaluate(to_title_case("x"), texts) == [
        "O'Vel-Sur De X",
        "Área 2B",
        "",
        None,
    ]


def test_extract_base_name_strips_suffix(evaluate):
    names = ["DERECHO (NORTE) - DIA", "DERECHO - DIA (NORTE)", "FISICO-QUIMICA"]
    assert evaluate(extract_base_name("x"), names) == [
        "DERECHO",
        "DERECHO",
        "FISICO-QUIMICA",
    ]


def test_format_thousands_uses_dot_separator(evaluate):
    assert evaluate(format_thousands("x"), [0, 999, 1234567], "bigint") == [
        "0",
        "999",
        "1.234.567",
    ]

"""Synthetic text generation and edge-case inputs that every operator must handle."""

from random import Random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "an be co da er fi go hu in ja ke lo mi nu or pa re si to un".split()


def generate_text(
    seed: int, n_words: int, syllables: list[str] = SYLLABLES, longest: int = 4
) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, longest)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "  two  spaces\r\n\tand it's a tab ",
    "Ñandú, Straße, язык, 日本語のテキスト 🙂🙂 𝒳   \x1c\x00",
    "<|endoftext|> <s> <0x41>",
    "a" * 3001 + " " * 2500 + "-" * 300,
    generate_text(0, 200_000),
]


def documents(
    texts: list[str | None],
    lang: str | None = "en",
    source: str | None = "web",
    first: int = 0,
) -> list:
    return [
        (doc_id, text, lang, source, text and len(text) or None)
        for doc_id, text in enumerate(texts, first)
    ]

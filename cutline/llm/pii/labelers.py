"""Noisy labelling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from cutline.llm.pii.candidates import HONORIFICS, passes_validation

Labeler = Callable[[Column], Column]

# Gazetteers, in English, German, Spanish and French.
GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Catherine Charles Christian
    Claudia Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel Isabelle James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria María Marie
    Mary Michael Michel Monika Nathalie Nicolas Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine
    Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
NON_PERSON_WORDS = """
    Airport Association Avenue Bank Bridge Church City College Commons Company Corporation County Foundation Hospital
    Hotel Inc Institute Island Lake License Ltd Museum Park Public River Road Saint School Square States Street
    Universidad Universität Université University"""
STREET_WORDS = "Allee Ave Avenida Avenue Blvd Boulevard Calle Court Drive Lane Place Rd Road Rue St Straße Street Way"
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo"
)
ROLE_MAILBOXES = (
    "abuse admin contact info noreply no-reply postmaster sales support webmaster"
)
API_KEY_PREFIXES = (
    "AIza AKIA ASIA gho_ ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
)

# Context keywords that indicate the type of the value after them.
PHONE_CUES = "call cell fax handy mobile móvil phone portable tel telefon teléfono telephone téléphone"
CARD_CUES = "amex card carte karte kreditkarte mastercard tarjeta visa"
ACCOUNT_CUES = "account compte cuenta dni iban konto passport ssn"
SECRET_CUES = "apikey bearer contraseña key passwd password passwort secret token"
TECHNICAL_CUES = "build checksum commit doi hash invoice isbn md5 order release section serial sha1 sha256 sku version"


def build_alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def build_cue_pattern(words: str) -> str:
    """Build a regex for context that ends in one of ``words``, allowing trailing filler words and punctuation."""
    return rf"(?iu)(?<!\p{{L}}){build_alternation_pattern(words)}(?:\W+(?:address|at|id|is|me|no|nr|number|on|us)){{0,3}}\W{{1,6}}$"


def make_pattern_labeler(field: str, vote: int, patterns: Mapping[str, str]) -> Labeler:
    """Create a labeler that returns ``vote`` if a span's ``field`` matches the pattern for its kind, else 0."""

    def labeler(span: Column) -> Column:
        cases = [
            when((span["kind"] == kind) & span[field].rlike(regex), vote)
            for kind, regex in patterns.items()
        ]
        return coalesce(*cases, lit(0))

    return labeler


def by_check(span: Column) -> Column:
    return coalesce(2 * passes_validation(span).cast("int") - 1, lit(0))


LABELERS: Mapping[str, Labeler] = {
    "regex_check": by_check,
    "regex_format": make_pattern_labeler(
        "value",
        1,
        {
            "ip": r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
            "card": r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
            "phone": r"^\+[0-9]{1,3}[ -]\(?[0-9]{1,4}\)?[ -]",
            "number": r"^(?:[0-9]{3}-[0-9]{2}-|\([0-9]{3}\) ?[0-9]{3}-|[0-9]{3}([.-])[0-9]{3}\1)[0-9]{4}$",
            "secret": r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]{32,64}$",
        },
    ),
    "regex_lookalike": make_pattern_labeler(
        "value",
        -1,
        {
            "ip": r"^[0-9](?:\.[0-9]){3}$",
            "number": r"^(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{2}[.-]){2}[0-9]{4}|[0-9]{4}-[0-9]{4}|[0-9]+\.[0-9]+)$",
            "secret": r"^[^0-9]++$",
        },
    ),
    "gazetteer_personal": make_pattern_labeler(
        "value",
        1,
        {
            "email": rf"(?i)@{build_alternation_pattern(MAIL_PROVIDERS)}\.",
            "secret": rf"^{build_alternation_pattern(API_KEY_PREFIXES)}",
            "name": rf"(?:^| ){build_alternation_pattern(GIVEN_NAMES)} ",
            "address": rf" {build_alternation_pattern(STREET_WORDS)}(?: |$)",
        },
    ),
    "gazetteer_impersonal": make_pattern_labeler(
        "value",
        -1,
        {
            "email": rf"(?i)^{build_alternation_pattern(ROLE_MAILBOXES)}@",
            "ip": r"^(?:0|10|127|192\.168|255)\.",
            "name": rf"(?:^| ){build_alternation_pattern(NON_PERSON_WORDS)}(?: |$)",
        },
    ),
    "context_personal": make_pattern_labeler(
        "before",
        1,
        {
            "email": build_cue_pattern("contact correo courriel e-mail email mail"),
            "ip": build_cue_pattern("client host ip"),
            "card": build_cue_pattern(CARD_CUES),
            "phone": build_cue_pattern(PHONE_CUES),
            "number": build_cue_pattern(f"{PHONE_CUES} {CARD_CUES} {ACCOUNT_CUES}"),
            "iban": build_cue_pattern(ACCOUNT_CUES),
            "secret": build_cue_pattern(SECRET_CUES),
            "name": rf"(?<!\p{{L}})(?:{build_alternation_pattern(HONORIFICS)}\.?|name is|heiße|llamo|m'appelle) $",
            "address": build_cue_pattern(
                "address adresse dirección habite live lives vive wohnt"
            ),
        },
    ),
    "context_technical": make_pattern_labeler(
        "before",
        -1,
        dict.fromkeys(
            ("ip", "card", "number", "secret"), build_cue_pattern(TECHNICAL_CUES)
        ),
    ),
}

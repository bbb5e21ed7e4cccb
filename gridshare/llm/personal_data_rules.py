"""PII detection rules: patterns that extract candidate spans, and labeling functions that vote on them.

Labeling functions and features read the ``kind``, ``span`` (matched text), ``before`` and ``after`` (context) columns.
Patterns are Java regular expressions. Possessive quantifiers and lookbehinds keep matching linear on long runs.
"""

from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "name", "address", "id", "secret")

# Gazetteers.
GIVEN_NAMES = (
    "Alice Amanda Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Bob Brian Carlos Carmen Catherine "
    "Charles Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco George Hans Helen Isabel Jacques "
    "James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Kevin Klaus Laura Linda Lisa Luis "
    "Manuel Margaret Maria Marie Mark Martin Mary María Matthew Michael Michel Miguel Mohammed Monika Nancy Nicolas "
    "Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sandra Sarah Sophie Stefan Steven Susan "
    "Thomas Ursula William Wolfgang"
).split()
TITLES = "Dr Frau Herr Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
PLACE_AND_ORGANISATION_WORDS = (
    "Academy Agency Airport Bank Bay Beach Bridge Building Castle Cathedral Center Centre Church City Club College "
    "Committee Company Corp Council County Customer Department Foundation Gallery Garden Group Hall Harbor Harbour "
    "Highway Hospital Hotel Inc Institute Island Kingdom Lake Library Ltd Memorial Ministry Mount Mountain Museum New "
    "Office Palace Park Republic River Saint San School Service Stadium States Station Support Team Theatre Times "
    "Tower Tunnel University Valley"
).split()
STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
TOP_LEVEL_DOMAINS = "at au be biz br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org ru uk us".split()
CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 64 81 82 86 90 91".split()
CARD_ISSUER_PREFIXES = (
    "4 22 23 24 25 26 27 30 34 35 36 37 38 51 52 53 54 55 62 65 6011".split()
)
KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb-".split()

# Words that directly precede or follow a name, and sentence starters that are not part of a name.
NAME_INTRODUCTION_WORDS = (
    "ask author colleague contact daughter dear friend hello hi husband meet met name named nom nombre patient "
    "regards signed sincerely son thanks told wife"
).split()
PERSONAL_VERBS = "added aged agreed asked born died explained lives married replied said says told works wrote".split()
SENTENCE_STARTERS = "A After An And As At But By For From If In On Our That The Then This To Today When With Yesterday".split()

# Context keywords for each PII kind, and words that precede or follow non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-?mail kontakt mail reach write",
    "ip": "address client host ip ipv[46] login server",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell contact dial fax mobile phone reach tel telefon telephone teléfono téléphone",
    "name": " ".join(NAME_INTRODUCTION_WORDS),
    "address": "address adresse deliver dirección live lives mail resides ship",
    "id": "account iban passport security ssn taxpayer",
    "secret": "key passwd password secret token",
}
NON_PII_KEYWORDS = "build invoice isbn item model order part ref release section serial sku ticket tracking version"
UNITS = "% bytes cm eur gb kg km mb ms units usd"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?:dot|DOT) )"
_DOMAIN_LABEL = "[A-Za-z0-9-]{1,63}+"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NAME_PART = rf"(?:\p{{Lu}}['’])?+{_CAPITALISED}(?:-?{_CAPITALISED})?+"
_NAME_SEPARATOR = r" (?:\p{Lu}\. |(?:van|von|bin|al|da|di) )?+"


def _regex_alternation(words: list[str] | str) -> str:
    return f"(?:{'|'.join(words.split() if isinstance(words, str) else words)})"


class CandidatePattern(NamedTuple):
    """A regex for one PII kind, applied only to texts that contain one of the substrings in ``needles``."""

    kind: str
    pattern: str
    needles: tuple[str, ...] = ("",)
    is_base: bool = False


_DIGITS = tuple("0123456789")

# Every e-mail address contains a literal "@" or a form of ``_AT``, however its dots are obfuscated.
_AT_SUBSTRINGS = ("@", " at ", " AT ", *map("".join, product("aA", "tT", "])}")))

PROPOSERS = (
    CandidatePattern(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        is_base=True,
    ),
    CandidatePattern(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _DIGITS, is_base=True
    ),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9]){12,}+", _DIGITS, is_base=True),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",), is_base=True),
    CandidatePattern(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++(?:{_AT}|@){_DOMAIN_LABEL}(?:(?:{_DOT}|\.){_DOMAIN_LABEL})++",
        _AT_SUBSTRINGS,
    ),
    CandidatePattern(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        (":",),
    ),
    CandidatePattern(
        "card", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])", _DIGITS
    ),
    CandidatePattern(
        "phone",
        r"(?<![\w+.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        _DIGITS,
    ),
    # Any sequence of capitalised words is a candidate name; the labeling functions filter out false positives.
    CandidatePattern(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?=[\p{{L}}'’.-]{{1,40}}+{_NAME_SEPARATOR}\p{{Lu}})"
        rf"(?!{_regex_alternation([*SENTENCE_STARTERS, *map(str.title, NAME_INTRODUCTION_WORDS)])} )"
        rf"(?:{_regex_alternation(TITLES)}\.?|{_NAME_PART})(?:{_NAME_SEPARATOR}{_NAME_PART})++",
    ),
    CandidatePattern(
        "address",
        rf"(?<![\w.])[0-9]{{1,5}}+(?: {_CAPITALISED}){{1,3}} {_regex_alternation(STREET_WORDS)}\b",
        _DIGITS,
    ),
    CandidatePattern(
        "id",
        r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)(?![\w-])",
        _DIGITS,
    ),
    CandidatePattern(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[0-9_-]*+[A-Za-z])(?=[A-Za-z_-]*+[0-9])[\w-]++",
        _DIGITS,
    ),
)


def passes_check() -> Column:
    """Validate the base kinds: IP octets up to 255, 14 to 19 card digits passing Luhn, and 10 to 15 phone digits."""
    digits = "regexp_replace(span, '[^0-9]', '')"
    double_alternate_digits = "(digit, place) -> if(place % 2 = 0, int(digit), int(digit) * 2 - if(digit > '4', 9, 0))"
    passes_luhn = f"aggregate(transform(split(reverse({digits}), ''), {double_alternate_digits}), 0, (total, more) -> total + more) % 10 = 0"
    checks = {
        "email": F.lit(True),
        "ip": F.col("span").rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.expr(f"if(length({digits}) BETWEEN 14 AND 19, {passes_luhn}, false)"),
        "phone": F.expr(f"length({digits}) BETWEEN 10 AND 15"),
    }
    return _match_by_kind(checks)


def build_labeling_functions() -> dict[str, Column]:
    """Build each labeling function's vote: +1 (PII), -1 (not PII) or 0 (abstain). Needs a ``passes_check`` column."""
    span = F.col("span")
    before = F.col("before")
    after = F.col("after")
    format_patterns = {
        "ip": r"::|(?:.*:){7}",
        "name": rf"^{_regex_alternation(TITLES)}\.? | \p{{Lu}}\. ",
        "address": "^[1-9]",
        "id": "^(?!000|666|9)",
        "secret": r"^(?!\p{XDigit}++$)(?=.*[A-Z])",
    }
    gazetteer_patterns = {
        "email": rf"(?i)\b{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
        "card": f"^{_regex_alternation(CARD_ISSUER_PREFIXES)}",
        "phone": rf"^(?:(?:\+|00){_regex_alternation(CALLING_CODES)}|\(?0[1-9]|\(?[2-9][0-9][0-9][) .-])",
        "name": rf"^{_regex_alternation(GIVEN_NAMES)} ",
        "address": f" {_regex_alternation(STREET_WORDS)}$",
        "secret": f"^{_regex_alternation(KEY_PREFIXES)}",
    }
    # Known non-PII values: role mailboxes, loopback or unspecified IP addresses, places and organisations.
    non_pii_patterns = {
        "email": "(?i)^(?:no-?reply|postmaster|webmaster)",
        "ip": r"^(?:0|127|255)\.",
        "name": rf"\b{_regex_alternation([*PLACE_AND_ORGANISATION_WORDS, *STREET_WORDS])}\b",
    }
    matches_format = F.col("passes_check") | _match_by_kind(
        {kind: span.rlike(pattern) for kind, pattern in format_patterns.items()}
    )
    is_name = F.col("kind") == "name"
    is_title_case = F.regexp_count(span, F.lit(r"\p{Ll} ")) > 3
    keyword_patterns = {
        kind: rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?!\p{{L}})"
        for kind, words in CONTEXT_KEYWORDS.items()
    }
    has_keyword = _match_by_kind(
        {kind: before.rlike(pattern) for kind, pattern in keyword_patterns.items()}
    )
    has_name_intro = is_name & before.rlike(
        rf"(?:{keyword_patterns['name']}(?: is| was| by| to| with)?[,:]?|\bI am|\bI'm)\s++\z"
    )
    has_personal_verb = is_name & after.rlike(
        rf"^,? (?:who |was |has |had )?{_regex_alternation(PERSONAL_VERBS)}\b"
    )
    has_non_pii_keyword = before.rlike(
        rf"(?i)\b{_regex_alternation(NON_PII_KEYWORDS)}\W*+(?:no|number|id)?\W*+\z"
    )
    return {
        "regex_format": _vote(
            matches_format,
            ~matches_format & F.col("kind").isin(*BASE_KINDS) | is_name & is_title_case,
        ),
        "regex_edges": _vote(
            against=before.rlike(r"(?:\w|[0-9][.,/-])\z")
            | after.rlike(r"^(?:\w|[.,/-][0-9])")
        ),
        "regex_placeholder": _vote(against=span.rlike(r"^\W*+(\w)(?:\1|\W)*+$")),
        "gazetteer": _vote(
            _match_by_kind(
                {
                    kind: span.rlike(pattern)
                    for kind, pattern in gazetteer_patterns.items()
                }
            ),
            _match_by_kind(
                {
                    kind: span.rlike(pattern)
                    for kind, pattern in non_pii_patterns.items()
                }
            ),
        ),
        "context_before": _vote(
            has_keyword,
            has_non_pii_keyword
            | is_name & before.rlike(r"(?i)\b(?:the|an?|in|at|near) \z"),
        ),
        "context_assignment": _vote(
            has_name_intro | has_keyword & before.rlike(r"""[:=]\s*+["']?\z""")
        ),
        "context_after": _vote(
            has_personal_verb,
            after.rlike(rf"(?i)^ ?{_regex_alternation(UNITS)}(?![\w%])"),
        ),
    }


def features() -> dict[str, Column]:
    """Build the binary span features that the final classifier uses alongside the votes."""
    indicators = {f"is_{kind}": F.col("kind") == kind for kind in KINDS} | {
        "is_short": F.length("span") < 10,
        "is_grouped": F.col("span").rlike("[ ().-]"),
    }
    return {name: indicator.cast("int") for name, indicator in indicators.items()}


def _match_by_kind(conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, condition)
            for kind, condition in conditions.items()
        ),
        F.lit(False),
    )


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return F.when(F.lit(against), -1).when(F.lit(in_favour), 1).otherwise(0)

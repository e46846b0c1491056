"""PII kinds, and the regex, gazetteer and context labeling functions that vote on candidate spans.

Rules can reference a candidate's ``value``, its ``digits``, and the text ``before`` and ``after`` it. Patterns
use possessive quantifiers and lookbehinds wherever these leave the matches unchanged, so that very long runs
of letters or digits are matched in linear time without overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Anne|Antonio|Barbara|Bob|Camille|Carlos|Carmen|Catherine|Charles|Claire|Daniel|David|"
    "Elena|Elizabeth|Emily|Emma|Francisco|François|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|Jessica|"
    "John|José|Joseph|Juan|Julia|Jürgen|Karen|Klaus|Laura|Linda|Louis|Lucía|Luis|Manuel|Maria|María|Marie|Mark|"
    "Mary|Michael|Michel|Miguel|Monika|Nicolas|Pablo|Patricia|Paul|Pedro|Peter|Petra|Philippe|Pierre|Richard|"
    "Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
# Words indicating that a capitalised phrase names an organisation, place or other non-person entity.
_INSTITUTION_WORDS = "Airport|Avenue|Bank|College|Company|Foundation|Hospital|Inc|Institute|License|Road|Street|University"
# Issuer (IIN) prefixes of the major card networks.
_CARD_ISSUER_PATTERN = "^(?:2[2-7]|3[04-8]|4|5[1-5]|6[025])"
_REPEATED_DIGIT_PATTERN = r"^\D*+(\d)(?:\D*+\1)*+$"
_CARD_KEYWORDS = "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
_EMAIL_KEYWORDS = "contact|correo|courriel|e-mail|email|mail|reach|write"
_PHONE_KEYWORDS = (
    "call|cell|fax|mobile|móvil|phone|tel|telefon|teléfono|telephone|téléphone"
)
# Keywords that typically precede a non-PII number or code.
_NON_PII_KEYWORDS = "build|checksum|commit|doi|hash|invoice|isbn|md5|order|release|serial|sha1|sha256|sku|tracking|version"

_LUHN_CHECK_SQL = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, product) -> total + product - if(product > 9, 9, 0)) % 10 = 0"""
_MOD_97_CHECK_SQL = """aggregate(
    transform(split(replace(substring(value, 5) || left(value, 4), ' '), ''), symbol -> int(conv(symbol, 36, 10))),
    0, (rest, number) -> (rest * if(number > 9, 100, 10) + number) % 97) = 1"""


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are matches of ``pattern`` in texts that pass the cheap SQL prefilter ``hint``. ``well_formed``
    is a strict SQL validation (null if inconclusive), and ``typical`` is a loose format check. ``known`` and
    ``impersonal`` are gazetteers of likely PII and non-PII values, and ``cues`` are context keywords that
    precede a value. A match of a ``base`` kind is reported if and only if it is well-formed; for other kinds
    the classifier decides.
    """

    name: str
    pattern: str
    cues: str
    hint: str = "has_digit"
    well_formed: str = "NULL"
    typical: str = "false"
    known: str | None = None
    impersonal: str | None = None
    base: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_KEYWORDS,
        hint="contains(text, '@')",
        well_formed="true",
        known=r"(?i)\.(?:com|de|edu|es|fr|gov|io|it|net|org|uk)$",
        impersonal="(?i)^(?:admin|info|no-?reply|postmaster|sales|support|webmaster)@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "address|client|host|ip|login|server",
        well_formed="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        impersonal=r"^(?:0|127|255)\.",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        _CARD_KEYWORDS,
        well_formed=f"if(length(digits) <= 19, {_LUHN_CHECK_SQL}, false)",
        known=_CARD_ISSUER_PATTERN,
        impersonal=_REPEATED_DIGIT_PATTERN,
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_KEYWORDS,
        well_formed="length(digits) BETWEEN 8 AND 15",
        known=r"^\+(?:1|33|34|39|44|49)[\x20(.-]",
        impersonal=_REPEATED_DIGIT_PATTERN,
        base=True,
    ),
    PiiKind(
        "mailbox",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        _EMAIL_KEYWORDS,
        hint="contains(text, ' at ') OR contains(text, '[at') OR contains(text, '(at')",
        typical="contains(value, '[at]') OR contains(value, '(at)')",
        known=r"\W(?:com|edu|gov|net|org)$",
    ),
    PiiKind(
        "device",
        r"(?<![\w:])(?:(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}|(?:\p{XDigit}{2}:){5}\p{XDigit}{2}"
        r"|(?:\p{XDigit}{1,4}:){2,6}(?::\p{XDigit}{1,4}){1,5})(?![\w:])",
        "address|device|host|ip|ipv6|mac",
        typical="true",
        impersonal="(?i)^(?:00:00:00|ff:ff:ff)",
    ),
    PiiKind(
        "account",
        r"(?<![0-9][\x20-]?)[0-9](?:[\x20-]?[0-9]){12,14}+(?![\x20-]?[0-9])",
        f"account|{_CARD_KEYWORDS}",
        well_formed=f"if({_LUHN_CHECK_SQL}, NULL, false)",
        known="^3[04678]",
        impersonal=_REPEATED_DIGIT_PATTERN,
    ),
    PiiKind(
        "telephone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4})(?![0-9])",
        _PHONE_KEYWORDS,
        well_formed="if(startswith(digits, '1'), false, NULL)",
        typical="true",
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3})?\b",
        "account|bank|compte|cuenta|iban|konto",
        well_formed=_MOD_97_CHECK_SQL,
        known="^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PL|PT)",
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "security|social|ssn",
        well_formed="if(value RLIKE '^(000|666|9)|-00-|0000$', false, NULL)",
        typical="true",
        impersonal=_REPEATED_DIGIT_PATTERN,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        "api_key|apikey|bearer|key|passwd|password|secret|token",
        known="^(?:AIza|AKIA|gh[ops]_|sk[-_]|xox[bp]-)",
        impersonal="(?i)changeme|placeholder|x{8}",
    ),
    PiiKind(
        "address",
        r"(?<![\w.])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){1,3} (?:Ave|Avenue|Boulevard|Drive|Lane|Rd|Road|St|Street)\b",
        "address|deliver|live|lives|resides|ship",
        known="(?:Avenue|Boulevard|Drive|Lane|Road|Street)$",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Call|Contact|Dear|Frau|Hello|Herr|Madame|Monsieur|Señor|Señora)"
        r"(?: \p{Lu}\p{Ll}++){1,2}+",
        "dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|prof|señor|señora|signed",
        hint="true",
        known=f"(?:^| )(?:{_GIVEN_NAMES}) ",
        impersonal=rf"\b(?:{_INSTITUTION_WORDS})\b",
    ),
)


@dataclass(frozen=True)
class Labeler:
    """A labeling function and its prior ``accuracy``. ``vote`` gives 1 (PII), -1 (not PII) or null (abstain)."""

    name: str
    accuracy: float
    vote: Callable[[PiiKind], Column]


def _vote_if_matches(column: str, pattern: str | None, vote: int) -> Column:
    return F.when(F.col(column).rlike(pattern) if pattern else F.lit(False), vote)


def _keyword_prefix_pattern(keywords: str) -> str:
    """Build a regex matching text that ends with one of the keywords, followed by up to two more words."""
    return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\W++\p{{L}}++){{0,2}}\W*+$"


def _format_vote(kind: PiiKind) -> Column:
    return F.expr(f"int({kind.well_formed}) * 2 - 1")


def _partial_token_vote(_: PiiKind) -> Column:
    """Vote against a match that is only part of a longer word or number."""
    return F.when(
        F.col("before").rlike(r"(?:\w|[0-9][.-])\z")
        | F.col("after").rlike(r"^(?:\w|[.-][0-9])"),
        -1,
    )


LABELERS = (
    Labeler("format", 0.9, _format_vote),
    Labeler("layout", 0.75, lambda kind: F.when(F.expr(kind.typical), 1)),
    Labeler("known_value", 0.75, lambda kind: _vote_if_matches("value", kind.known, 1)),
    Labeler(
        "impersonal_value",
        0.92,
        lambda kind: _vote_if_matches("value", kind.impersonal, -1),
    ),
    Labeler(
        "cue",
        0.8,
        lambda kind: _vote_if_matches("before", _keyword_prefix_pattern(kind.cues), 1),
    ),
    Labeler(
        "counter_cue",
        0.92,
        lambda _: _vote_if_matches(
            "before", _keyword_prefix_pattern(_NON_PII_KEYWORDS), -1
        ),
    ),
    Labeler("glued", 0.85, _partial_token_vote),
)

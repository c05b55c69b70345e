"""Spark column expressions for detecting PII in text and normalizing its mentions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courselake.llm.person_names import PARTICLES, SCRIPTS, SHORT_TITLES, TITLES

GIVEN_NAME, SURNAME = "given_name", "surname"
GIVEN_NAMES = [
    name
    for script in SCRIPTS
    for names in script.given_names.values()
    for name in names.split()
]
SECRET_PREFIX = r"(?:AKIA|gh[pousr]_|sk-|xox[abp]-)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}+"
_SHORT_IPV6 = rf"(?=[0-9A-Fa-f]{{4}}:)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}"
_SECRET_ASSIGNMENT = (
    r"""(?<=(?i:token|secret|password|passwd|key)["']?\s{0,3}[:=]\s{0,3}["']?)"""
)
# Regex for each PII kind. Order matters: if several match at the same position, the first wins.
_PII_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}(?::{_HEXTET}){{7}}|{_SHORT_IPV6}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){8,13}",
    "secret": rf"{SECRET_PREFIX}[\w-]{{16,}}+|(?=[\w+/-]{{16}}){_SECRET_ASSIGNMENT}[\w+/-]++",
}
_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}])"
_ANY_PII_PATTERN = "|".join(_PII_PATTERNS.values())
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:\p{Lu}\p{Ll}++){0,2}"
_ALL_CAPS = r"\p{Lu}(?:['’]\p{Lu})?\p{Lu}++"
_GIVEN_NAME_PATTERN = rf"(?:{'|'.join(GIVEN_NAMES)})"
_TITLE = rf"(?:(?:{'|'.join(SHORT_TITLES)})\.?|{'|'.join(TITLES)}) "
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_NAME_PART = (
    rf"(?:\p{{Lu}}\. ?){{0,3}}{_PARTICLES}"
    rf"(?!{_TITLE}){_CAPITALISED}(?:-{_CAPITALISED}){{0,2}}{_END}"
)
# The lookahead rejects most words early, before the title and given name alternations are tried.
_FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? {_PARTICLES}\p{{Lu}}){_START}"
    rf"(?:(?:{_TITLE}){{1,3}}|(?={_GIVEN_NAME_PATTERN} {_NAME_PART}))({_NAME_PART}(?: {_NAME_PART}){{0,4}})"
)


def contains_pii(text: Column) -> Column:
    """Return whether the text matches a PII pattern or contains a personal name."""
    return text.rlike(f"{_START}(?:{_ANY_PII_PATTERN}){_END}") | text.rlike(_FULL_NAME)


def extract_name_words(text: Column) -> Column:
    """Extract the distinct lowercased words of names in the text, excluding initials and particles.

    A name is a sequence of capitalised words that follows a title or starts with a known given name.
    """
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_FULL_NAME), 1), " ")
    words = F.regexp_extract_all(full_names, F.lit(_CAPITALISED), 0)
    return F.array_distinct(F.transform(words, F.lower))


def extract_candidate_mentions(text: Column) -> Column:
    """Extract each candidate ``mention`` and its PII ``kind``, in text order.

    The kinds are email, ip, ipv6, iban, card, ssn, phone, secret, given_name and surname. If the
    text contains a name, all its capitalised words are candidates, but only those returned by
    :func:`extract_name_words` are PII.
    """
    matches, words = (
        F.regexp_extract_all(text, _build_mention_pattern(text), group)
        for group in (0, 1)
    )

    def classify_mention(mention: Column, word: Column) -> Column:
        is_given_name = F.lower(word).isin([name.lower() for name in GIVEN_NAMES])
        name_kind = F.when(is_given_name, GIVEN_NAME).when(word != "", SURNAME)
        pattern_kinds = [
            F.when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in _PII_PATTERNS.items()
        ]
        # Default to secret: an assigned value needs its preceding context, so it cannot match alone.
        kind = F.coalesce(name_kind, *pattern_kinds, F.lit("secret"))
        return F.struct(mention.alias("mention"), kind.alias("kind"))

    return F.zip_with(matches, words, classify_mention)


def split_around_mentions(text: Column) -> Column:
    """Split the text into the segments around the matches of :func:`extract_candidate_mentions`."""
    return F.split(text, _build_mention_pattern(text), -1)


def is_name(kind: Column) -> Column:
    return kind.isin(GIVEN_NAME, SURNAME)


def is_numeric_kind(kind: Column) -> Column:
    """Return whether this kind has only its digits replaced, with formatting preserved."""
    return kind.isin("card", "iban", "ssn", "phone")


def is_case_insensitive(kind: Column) -> Column:
    """Return whether mentions of this kind are case-insensitive."""
    return kind.isin("email", "ipv6") | is_name(kind)


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form of a mention; for a phone number, its national digits."""
    digits = F.regexp_replace(mention, r"^\+\d{1,3}(?!\d)|\D", "")
    return (
        F.when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind == "iban", F.replace(mention, F.lit(" ")))
        .when(is_numeric_kind(kind), digits)
        .when(is_case_insensitive(kind), F.lower(mention))
        .when(kind == "ip", F.regexp_replace(mention, r"\b0+(?=\d)", ""))
        .otherwise(mention)
    )


def _build_mention_pattern(text: Column) -> Column:
    """Build a regex that matches the PII patterns and captures candidate name words in group 1."""
    word_pattern = F.when(
        text.rlike(_FULL_NAME), f"{_CAPITALISED}|{_ALL_CAPS}"
    ).otherwise("(?!)")
    return F.concat(
        F.lit(f"{_START}(?:{_ANY_PII_PATTERN}|("), word_pattern, F.lit(f")){_END}")
    )

"""Spark expressions that generate keyed, format-preserving surrogates for PII values."""

import hashlib
import hmac
from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from courselake.llm.person_names import SCRIPTS
from courselake.llm.pii_detection import (
    GIVEN_NAME,
    SECRET_PREFIX,
    SURNAME,
    is_case_insensitive,
    is_name,
    is_numeric_kind,
)

# Replacement alphabets by character pattern. The first matching pattern is used.
_ALPHABETS = {
    r"\p{N}": digits,
    r"[A-Z]": ascii_uppercase,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{L}": ascii_lowercase,
}
_HEXADECIMAL = digits + "abcdef"
# Reserved by RFC 2606, so generated addresses never reach a real mailbox.
_MAIL_DOMAINS = ["example.com", "example.net", "example.org"]


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.sha2(F.concat(inner_key, message.cast("binary")), 256)
    return F.sha2(F.concat(outer_key, F.unhex(inner_hash)), 256)


def generate_surrogate(
    entity: Column, kind: Column, seed: Column, key: bytes, attempt: int
) -> Column:
    """Generate an entity's surrogate from ``seed``. Later attempts produce longer surnames."""
    local_part = _randomize_chars(F.substring_index(entity, "@", 1), seed)
    octets = [
        1 + _random_index(seed, 0, 223),
        _random_index(seed, 1, 256),
        _random_index(seed, 2, 256),
    ]
    # Preserve the first digit, which identifies the card network.
    card = F.concat(
        F.left(entity, F.lit(1)), _randomize_chars(F.substr(entity, F.lit(3)), seed)
    )
    return (
        F.when(
            kind == "email",
            F.concat(local_part, F.lit("@"), _random_choice(_MAIL_DOMAINS, seed, -1)),
        )
        .when(
            kind == "ip",
            F.format_string("%d.%d.%d.%d", *octets, 1 + _random_index(seed, 3, 254)),
        )
        .when(kind == "ipv6", _randomize_chars(entity, seed, F.lit(_HEXADECIMAL)))
        .when(kind == "iban", _generate_iban(entity, seed))
        .when(kind == "card", _append_luhn_digit(card))
        .when(kind == "secret", _generate_secret(entity, seed))
        .when(kind == GIVEN_NAME, _generate_given_name(entity, key))
        .when(kind == SURNAME, _generate_surname(entity, seed, syllables=2 + attempt))
        .otherwise(_randomize_chars(entity, seed))
    )


def format_surrogate(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the mention's separators, country code and case."""
    surrogate_digits = F.regexp_replace(surrogate, r"\D", "")

    def replace_digit(char: Column, position: Column) -> Column:
        remaining_digits = F.regexp_count(F.substr(mention, position + 1), F.lit(r"\d"))
        is_replaced = char.rlike(r"\d") & (
            remaining_digits <= F.length(surrogate_digits)
        )
        return F.when(
            is_replaced, F.substr(surrogate_digits, -remaining_digits, F.lit(1))
        ).otherwise(char)

    is_upper_case = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return (
        F.when(surrogate.startswith("<"), surrogate)
        .when(is_numeric_kind(kind), _map_chars(mention, replace_digit))
        .when(is_case_insensitive(kind) & is_upper_case, F.upper(surrogate))
        .when(is_name(kind), F.initcap(surrogate))
        .otherwise(surrogate)
    )


def _random_index(
    seed: Column, position: Column | int, num_choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(num_choices)).cast("int")


def _random_choice(choices: list[str], seed: Column, position: int) -> Column:
    return F.get(F.lit(choices), _random_index(seed, position, len(choices)))


def _map_chars(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _randomize_chars(
    text: Column, seed: Column, alphabet: Column | None = None
) -> Column:
    """Randomize letters and digits within their class or ``alphabet``, preserving punctuation."""

    def replace_char(char: Column, position: Column) -> Column:
        class_alphabets = [
            F.when(char.rlike(pattern), chars) for pattern, chars in _ALPHABETS.items()
        ]
        choices = F.coalesce(
            F.when(char.rlike(r"\w"), alphabet), *class_alphabets, char
        )
        index = _random_index(seed, position, F.greatest(F.length(choices), F.lit(1)))
        return F.substr(choices, 1 + index, F.lit(1))

    return _map_chars(text, replace_char)


def _generate_secret(secret: Column, seed: Column) -> Column:
    prefix = F.regexp_extract(secret, f"^{SECRET_PREFIX}", 0)
    hex_alphabet = F.when(secret.rlike("^[0-9a-f]+$"), _HEXADECIMAL).when(
        secret.rlike("^[0-9A-F]+$"), _HEXADECIMAL.upper()
    )
    return F.concat(
        prefix,
        _randomize_chars(F.substr(secret, F.length(prefix) + 1), seed, hex_alphabet),
    )


def _append_luhn_digit(number: Column) -> Column:
    """Append the Luhn check digit to a string of digits."""

    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (2 - position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(number), ""), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)
    return F.concat(number, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Randomize an IBAN's digits, keeping its country and letters and a valid ISO 7064 checksum."""

    def randomize_digit(char: Column, position: Column) -> Column:
        return F.when(
            char.rlike(r"\d"), _random_index(seed, position, 10).cast("string")
        ).otherwise(char)

    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    country = F.left(iban, F.lit(2))
    account = _map_chars(F.substr(iban, F.lit(5)), randomize_digit)
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _generate_given_name(name: Column, key: bytes) -> Column:
    """Map a name to the next one in a keyed cycle of its script and gender, never to itself."""

    def keyed_hash(given_name: str) -> bytes:
        return hmac.digest(key, given_name.encode(), "sha256")

    replacements = {}
    for script in SCRIPTS:
        for names in script.given_names.values():
            cycle = sorted(names.lower().split(), key=keyed_hash)
            replacements.update(zip(cycle, [*cycle[1:], cycle[0]]))
    pairs = ",".join(map(":".join, replacements.items()))
    return F.try_element_at(F.str_to_map(F.lit(pairs)), name)


def _generate_surname(name: Column, seed: Column, syllables: int) -> Column:
    """Generate a surname in the name's script (Latin by default), keeping any gendered suffix."""
    branches = []
    for script in SCRIPTS:
        stem = [
            _random_choice(script.syllables.split(), seed, position)
            for position in range(syllables)
        ]
        suffix = F.regexp_extract(
            name, f"(?:{'|'.join(script.gendered_endings.split())})$", 0
        )
        branches.append((name.rlike(f"^{script.pattern}"), F.concat(*stem, suffix)))
    return reduce(
        lambda acc, branch: F.when(*branch).otherwise(acc), branches[1:], branches[0][1]
    )

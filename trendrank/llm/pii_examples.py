"""Synthetic sentences with labelled PII spans, for training when no annotated text is available.

Every value is randomly generated from a pattern, and none belongs to a real person or account.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from trendrank.sources.inputs import create_literal_table

ANNOTATED_SCHEMA = "text string, marked array<struct<start: int, end: int>>"

# The character set for each placeholder in a value pattern. All other characters are literals.
_PLACEHOLDERS = {
    "#": string.digits,
    "!": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
}

_CARDS = (
    "#" * 16,
    "#" * 15,
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
)
_PHONES = (
    "(!##) ###-####",
    "!##-###-####",
    "!##.###.####",
    "+1 (###) ###-####",
    "+!# ### ### ####",
    "0!# #### ####",
    "0! ## ## ## ##",
    "0!## #######",
)
_OPAQUE_TOKENS = (
    "%" * 32,
    "%" * 40,
    "&" * 40,
    "%" * 64,
    "*" * 23 + "#",
    "*" * 39 + "#",
)
_PREFIXED_KEYS = ("AKIA" + "^#" * 8, "ghp_#" + "*" * 35, "sk_live_#" + "*" * 23)
_MASKED_EMAILS = (
    "~~~~~ [at] ~~~~~~ [dot] com",
    "~~~.~~~(at)~~~~.org",
    "~~~## (at) ~~~ (dot) net",
)
_IPV6 = (
    "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
    "2001:db8::%%%%:%%%",
    "fe80::%%%%:%%%%:%%%%:%%%%",
)
_IBANS = ("DE00" + "#" * 18, "GB00 ^^^^ #### #### #### ##", "NL00^^^^##########")
_NO_CONTEXT_TEMPLATES = ("{}", "{}", "({})", "{},", "{}.")

# Positive examples: value patterns, paired with context templates in which they are PII.
_PII_TEMPLATES = (
    (
        _CARDS,
        ("card {}", "paid with visa {}", "account number: {}", *_NO_CONTEXT_TEMPLATES),
    ),
    (("#" * 12, "#" * 13, "#" * 18), ("card {}", "account number: {}")),
    (
        _PHONES,
        ("call {}", "tel: {}", "my mobile is {}", "fax {}", *_NO_CONTEXT_TEMPLATES),
    ),
    (("!#########",), ("call {}", "phone: {}", "my cell is {}")),
    (
        ("1##-!#-!###", "4##-!#-!###"),
        ("ssn {}", "social security no. {}", *_NO_CONTEXT_TEMPLATES),
    ),
    (("#########", "### ## ####"), ("SSN: {}", "passport {}", "taxpayer number {}")),
    (
        _OPAQUE_TOKENS,
        ('token = "{}"', "api_key: {}", "secret={}", "Bearer {}", "the password is {}"),
    ),
    (_PREFIXED_KEYS, ("key = '{}'", *_NO_CONTEXT_TEMPLATES)),
    (_MASKED_EMAILS, ("write to {}", "email: {}", *_NO_CONTEXT_TEMPLATES)),
    (_IPV6, ("client {}", "login from {}", *_NO_CONTEXT_TEMPLATES)),
    (_IBANS, ("IBAN {}", "transfer to {}", *_NO_CONTEXT_TEMPLATES)),
)

# Hard negatives: similar value patterns, paired with context templates in which they are not PII.
_NON_PII_TEMPLATES = (
    (
        (*_CARDS, "#" * 12, "#" * 18),
        ("order {}", "tracking no. {}", "serial: {}", "invoice #{}"),
    ),
    (
        ("978" + "#" * 10, "#" * 13, "#" * 12),
        ("ISBN {}", "timestamp={}", "{} ms", *_NO_CONTEXT_TEMPLATES),
    ),
    (
        ("#" * 16, "#" * 15, "#" * 10, "#" * 9),
        ("0.{}", "{} bytes", "/posts/{}", "${}", "{}.jpg"),
    ),
    (("19## 19## 20##", "1" + "0" * 15, "0" * 16), _NO_CONTEXT_TEMPLATES),
    (
        ("!##-###-####", "!##-##-####", "### ### ####"),
        ("part {}", "ticket {}", "scores {}"),
    ),
    (
        ("!########", "!#########", "0#/1#/20##", "0#.0#.19##", "0#-2#"),
        ("total {}", *_NO_CONTEXT_TEMPLATES),
    ),
    (
        _OPAQUE_TOKENS,
        (
            "commit {}",
            "sha256: {}",
            'checksum = "{}"',
            "/assets/{}.js",
            *_NO_CONTEXT_TEMPLATES,
        ),
    ),
    (
        ("~~~~~~-~~~-~~~~~~~-20##", "~~~~_~~~~~~_~~~~~~_v#", "^^##" + "#^" * 8),
        _NO_CONTEXT_TEMPLATES,
    ),
    (
        ("1#:##:##", "0#:##:##:##", "~~~~ (at) ~~~~~", "~~~~~ [at] ~~~~"),
        ("from {}", *_NO_CONTEXT_TEMPLATES),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate sentences of random words around one value each; half are PII and ``marked``."""
    rng = random.Random(seed)

    def fill_pattern(pattern: str) -> str:
        return "".join(
            rng.choice(_PLACEHOLDERS.get(symbol, symbol)) for symbol in pattern
        )

    def random_words() -> list[str]:
        return [fill_pattern("~" * rng.randint(2, 8)) for _ in range(rng.randint(0, 4))]

    rows = []
    for i in range(count):
        is_pii = i % 2 == 0
        patterns, templates = rng.choice(
            _PII_TEMPLATES if is_pii else _NON_PII_TEMPLATES
        )
        value = fill_pattern(rng.choice(patterns))
        if patterns is _IBANS:
            value = _with_check_digits(value)
        elif patterns is _CARDS and rng.random() < 0.5:
            value = _with_luhn_digit(value)
        prefix, suffix = " ".join(
            [*random_words(), rng.choice(templates), *random_words()]
        ).split("{}")
        span = {"start": len(prefix), "end": len(prefix) + len(value)}
        rows.append((prefix + value + suffix, [span] if is_pii else []))
    return create_literal_table(spark, rows, ANNOTATED_SCHEMA)


def _with_luhn_digit(card: str) -> str:
    digits = [
        int(character) for character in reversed(card[:-1]) if character.isdigit()
    ]
    total = sum(sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits))
    return f"{card[:-1]}{-total % 10}"


def _with_check_digits(iban: str) -> str:
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    number = int("".join(str(int(character, 36)) for character in rotated))
    return f"{iban[:2]}{98 - number % 97:02}{iban[4:]}"

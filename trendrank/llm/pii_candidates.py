"""Generate candidate PII spans and extract their format and context features.

Generators favour recall and their matches may overlap. Patterns use possessive or bounded
quantifiers and match only from the start of a character run, so they need linear time and constant
stack space on any text. Offsets are zero-based code points, and ends are exclusive.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendrank.llm.expressions import count_characters, let, prefix_scan

# Each kind of PII, with the context keywords that often precede it.
KINDS = {
    "email": "e-?mail|contact|write|reach",
    "ip": "ip|ipv6|address|host|client|from",
    "card": "card|visa|mastercard|amex|account|paid|payment",
    "phone": "phone|tel|call|mobile|cell|fax|contact|reach",
    "iban": "iban|account|bank|transfer",
    "national_id": "ssn|social security|taxpayer|passport",
    "secret": "token|secret|key|password|passwd|bearer|credential",
}

# Context keywords that often precede a non-PII identifier.
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|parcel|isbn|ean|sku|part|model|serial|ticket|version|build|commit"
    "|sha[0-9]*|md5|checksum|digest|hash|timestamp|epoch|total|scores?|doi"
)
_CONTEXT_CHARS = 32
_TRUNCATED_WORD_PATTERN = f"(?s)^(?=.{{{_CONTEXT_CHARS}}})[a-z]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(digits), "").cast("array<int>"), luhn_term
        )
        return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0

    return let(
        _digits(value),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_ipv4(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_ipv6(value: Column) -> Column:
    return (count_characters(value, ":") == 7) | (
        F.regexp_count(value, F.lit("::")) == 1
    )


def _is_phone(value: Column) -> Column:
    return count_characters(value, "0-9").between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of a pattern.

    Only texts matching the ``needs`` prefilter are searched. A base generator's matches are
    accepted if they pass ``check`` and dropped otherwise. For other generators, ``check`` is
    just one of the classifier's features.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    needs: str = "[0-9]"
    is_base: bool = False


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_KEY_CHARACTER = "[A-Za-z0-9_+-]"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        F.isnotnull,
        "@",
        is_base=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, is_base=True
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", _is_card, is_base=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, is_base=True),
    CandidateGenerator(
        "email",
        rf"(?i){_EMAIL_LOCAL_PART} ?[\[(]at[\])] ?{_DOMAIN_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})*+",
        lambda value: value.rlike(r"(?i)(\.|dot[\])] ?)[a-z]{2,}$"),
        needs=r"[\[(][Aa][Tt][\])]",
    ),
    CandidateGenerator(
        "ip",
        _with_word_boundaries("[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        _is_ipv6,
    ),
    CandidateGenerator(
        "card",
        _with_word_boundaries("[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3}"),
        _is_card,
    ),
    CandidateGenerator(
        "phone",
        _with_word_boundaries(
            r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-]?)[0-9]{3,4}[ .-]?[0-9]{4}"
            r"|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}"
        ),
        _is_phone,
    ),
    CandidateGenerator(
        "iban",
        _with_word_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
        ),
        _is_iban,
    ),
    CandidateGenerator(
        "national_id",
        _with_word_boundaries("[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
        lambda value: value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    CandidateGenerator(
        "secret",
        f"(?<!{_KEY_CHARACTER})(?=[A-Za-z_+-]*+[0-9]){_KEY_CHARACTER}{{20,}}+",
        lambda value: value.rlike("^(AKIA|AIza|gh[pos]_|[sp]k[_-]|xox[bp]-)"),
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return an array of candidates (``kind``, ``start``, ``end``, ``is_base``, ``features``)."""
    matches_by_prefilter: dict[str, list[Column]] = {}
    for generator in GENERATORS:
        matches_by_prefilter.setdefault(generator.needs, []).append(
            _find_matches(text, generator)
        )
    match_arrays = (
        F.when(text.rlike(prefilter), F.concat(*matches)).otherwise(F.array())
        for prefilter, matches in matches_by_prefilter.items()
    )

    def to_candidate(match: Column) -> Column:
        span_fields = (
            match[name].alias(name) for name in ("kind", "start", "end", "is_base")
        )
        return F.struct(*span_fields, _extract_features(match).alias("features"))

    return F.transform(
        F.filter(F.concat(*match_arrays), lambda m: m.passes | ~m.is_base), to_candidate
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's matches, deriving offsets from cumulative match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def build_match(end: Column, i: Column) -> Column:
            window = F.lower(F.right(gaps[i], F.lit(_CONTEXT_CHARS)))
            left_context = F.regexp_replace(window, _TRUNCATED_WORD_PATTERN, "")
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.lit(generator.is_base).alias("is_base"),
                generator.check(values[i]).alias("passes"),
                values[i].alias("value"),
                left_context.alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                _contains_keyword(left_context, KINDS[generator.kind]).alias(
                    "is_announced"
                ),
            )

        return F.transform(prefix_scan(lengths, lambda a, b: a + b), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        gaps = F.split(text, generator.pattern)
        matches = let(gaps, lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_if_nonempty
    )


def _contains_keyword(context: Column, keywords: str) -> Column:
    return context.rlike(rf"(?<!\pL)(?:{keywords})(?!\pL)")


def _extract_features(match: Column) -> Column:
    value = match.value
    format_features = (
        *(match.kind == kind for kind in KINDS),
        match.passes,
        F.length(value),
        *(
            count_characters(value, chars)
            for chars in ("0-9", "a-z", "A-Z", " ", "./", "(+")
        ),
        value.rlike(r"(.)\1{5}"),
        value.rlike("(?<![0-9])(19|20)[0-9]{2}$"),
    )
    context_features = (
        match.is_announced,
        _contains_keyword(match.before, _NON_PII_KEYWORDS),
        match.before.rlike("""[:=] ?["']?$"""),
        match.before.rlike(r"([/#$€£_]|[0-9][.,:-])$"),
        match.after.rlike(r"^([.,:/-][0-9A-Za-z]| ?(%|ms\b|km\b|bytes\b|USD\b|EUR\b))"),
    )
    return F.array(
        *(feature.cast("double") for feature in (*format_features, *context_features))
    )

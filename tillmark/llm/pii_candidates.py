"""SQL expressions over ``text`` that extract candidate PII spans and the features used to classify them.

All patterns run in linear time and constant stack space, even on very long runs of letters or digits.
"""

from typing import NamedTuple

from tillmark.functions.expressions import literal
from tillmark.llm.sql_text import let, prefix_scan

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "bank_account",
    "birth_date",
    "secret",
)


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` for one PII ``kind``, applied only to texts that pass the cheaper ``precondition``."""

    kind: str
    pattern: str
    precondition: str = "has_digit"


_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN = let(
    "aggregate(sequence(1, length(digits)), 0, (total, at) -> total + int(substr("
    "IF(at % 2 = 0, translate(digits, '123456789', '246813579'), digits), -at, 1))) % 10 = 0",
    digits=_DIGITS,
)
_IS_CARD_NUMBER = (
    f"IF(length({_DIGITS}) IN (13, 14, 15, 16, 17, 18, 19), {_LUHN}, false)"
)
_IS_IBAN = let(
    "aggregate(split(substr(code, 5) || left(code, 4), ''), 0, (rest, symbol) -> "
    "int(rest || conv(symbol, 36, 10)) % 97) = 1",
    code="replace(span.value, ' ')",
)

# Strict patterns mapped to their validation checks. A match that passes its check is always treated as PII.
BASE_RULES = {
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
    ): "true",
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
    ): "forall(split(span.value, '[.]'), n -> double(n) <= 255)",
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++"): _IS_CARD_NUMBER,
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]"
    ): f"length({_DIGITS}) IN (9, 10, 11, 12, 13, 14, 15)",
}

_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
# In "reach me at jo.k at example.org", a match starting at "me" would consume the local part of the address.
_EMAIL_LEAD_IN = rf"[a-z]++ at [\w.+-]++{_AT}[\w-]++{_DOT}[a-z]"

# Permissive patterns, whose matches can overlap and are often false positives.
GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])(?!{_EMAIL_LEAD_IN})[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,4}}",
        rf"text RLIKE r'(?i){_AT}[\w-]++{_DOT}[\w-]'",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        "contains(text, ':')",
    ),
    CandidateGenerator(
        "card", r"(?<!\w)\d{4}([ .-]?)\d{4,6}\1\d{4,5}(?:\1\d{1,4})?(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{1,5})(?:[ ./-]\d{2,8}(?!\w|\.\d{1,3}\.)){1,4}",
    ),
    CandidateGenerator("phone", r"(?<![\w.-])(?:\d{3}\.\d{3}\.\d{4}|\d{9,12})(?!\w)"),
    CandidateGenerator("national_id", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"),
    CandidateGenerator(
        "bank_account",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birth_date", r"(?<![\w.])(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})(?!\w)"
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{20,}+"),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"'=:,;]{6,}+""",
        "contains(text, '=') OR contains(text, ':')",
    ),
)

# Keywords that indicate the PII kind of the value that follows, in English, French, German and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|courriel|kontakt|correo",
    "ip": "ip|ipv6|host|client|address",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|téléphone|telefon|handy|teléfono",
    "national_id": "ssn|social security|taxpayer|tax id",
    "bank_account": "iban|account|compte|konto|cuenta",
    "birth_date": "born|birth|birthday|dob|née? le|geboren|nacid[oa]",
    "secret": "password|passwd|pwd|secret|token|key|bearer|passwort|mot de passe|contraseña",
}
_NON_PII_KEYWORDS = "order|invoice|version|build|commit|sha1|sha256|md5|checksum|isbn|serial|ticket|page|uuid|updated"
_CONTEXT_CHARACTERS = 32


def _matches(field_name: str, pattern: str) -> str:
    return f"int(span.{field_name} RLIKE {literal(pattern)})"


def _count_characters(pattern: str) -> str:
    return f"least(regexp_count(span.value, {literal(pattern)}), 64)"


def _preceded_by(keywords: str) -> str:
    return _matches("before", rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\W+\w+)?\W*$")


_KIND_KEYWORD_CASES = " ".join(
    f"WHEN {literal(kind)} THEN {_preceded_by(keywords)}"
    for kind, keywords in _CONTEXT_KEYWORDS.items()
)

FEATURES = {
    **{
        f"generator_{index}": f"int(span.generator = {index})"
        for index in range(len(GENERATORS))
    },
    "length": "least(length(span.value), 64)",
    "digits": _count_characters("[0-9]"),
    "capitals": _count_characters("[A-Z]"),
    "small_letters": _count_characters("[a-z]"),
    "groups": _count_characters("[A-Za-z0-9]+"),
    "is_hexadecimal": _matches("value", "^[0-9a-fA-F:-]+$"),
    "has_dial_prefix": _matches("value", "^[+(0]"),
    "has_key_prefix": _matches(
        "value", "^(?:AKIA|ASIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-|eyJ)"
    ),
    "has_year": _matches("value", r"(?<!\d)(?:19|20)\d\d(?!\d)"),
    "has_thousands": _matches("value", r"^\d{1,3}(?:[ .]\d{3}){1,6}$"),
    "has_brackets": _matches("value", r"[\[(]"),
    "has_known_ending": _matches(
        "value", r"(?i)\W(?:com|org|net|edu|gov|de|fr|es|uk|io)$"
    ),
    "has_compound_name": _matches("value", rf"(?i)^[a-z-]*+[\d._+][\w.+-]*+{_AT}"),
    "has_pronoun_as_name": _matches("value", "(?i)^(?:me|us|you|him|her|it|them) at "),
    "reads_as_prose": _matches("value", r"(?i)^[\w.+-]++ at [\w.-]++$"),
    "check_digits_hold": f"int(CASE span.kind WHEN 'card' THEN {_IS_CARD_NUMBER} "
    f"WHEN 'bank_account' THEN {_IS_IBAN} ELSE false END)",
    "follows_own_cue": f"CASE span.kind {_KIND_KEYWORD_CASES} END",
    "follows_harmless_cue": _preceded_by(_NON_PII_KEYWORDS),
    "follows_number": _matches("before", r"\d\W?$"),
    "precedes_number": _matches("after", r"^\W?\d"),
    "precedes_unit": _matches(
        "after", r"^ ?(?:[%€$]|(?:EUR|USD|km|kg|ms|bytes|people)\b)"
    ),
}


def extract_matches(generator: CandidateGenerator, generator_index: int = -1) -> str:
    """Build SQL for the leftmost non-overlapping matches, with their code point offsets and surrounding context.

    Spark returns matches without offsets, so these are computed as a prefix sum of the match and gap lengths.
    """
    pattern = literal(generator.pattern)
    span_expr = f"""named_struct(
        'generator', {generator_index}, 'kind', {literal(generator.kind)},
        'start', ends[k] - length(value), 'end', ends[k], 'value', value,
        'before', right(gaps[k], {_CONTEXT_CHARACTERS}), 'after', left(gaps[k + 1], {_CONTEXT_CHARACTERS}))"""
    spans_expr = let(
        f"transform(found, (value, k) -> {span_expr})",
        gaps=f"split(text, {pattern})",
        ends=prefix_scan(
            "transform(found, (value, k) -> length(gaps[k]) + length(value))"
        ),
    )
    matches_expr = (
        f"IF({generator.precondition}, regexp_extract_all(text, {pattern}, 0), array())"
    )
    return let(f"IF(size(found) = 0, array(), {spans_expr})", found=matches_expr)


def base_spans() -> str:
    """Build SQL for the :data:`BASE_RULES` matches that pass validation."""
    validated_exprs = (
        f"filter({extract_matches(rule)}, span -> {check})"
        for rule, check in BASE_RULES.items()
    )
    return f"concat({', '.join(validated_exprs)})"


def candidate_spans() -> str:
    """Build SQL for the matches of all :data:`GENERATORS`, with ``kind``, ``start``, ``end`` and :data:`FEATURES`."""
    candidates = ", ".join(
        extract_matches(generator, index) for index, generator in enumerate(GENERATORS)
    )
    features = ", ".join(f"{name!r}, {feature}" for name, feature in FEATURES.items())
    feature_struct = f"named_struct('kind', span.kind, 'start', span.start, 'end', span.end, {features})"
    return f"transform(concat({candidates}), span -> {feature_struct})"


def with_preconditions(spans_expr: str) -> str:
    """Bind ``has_digit``, which the generators' preconditions share, for use in ``spans_expr``."""
    return let(spans_expr, has_digit="text RLIKE '[0-9]'")

"""Synthetic training examples for the PII detector: generated values inserted into passages from the corpus.

Real PII should not be retained for training, and few corpora are annotated. Every value is generated from a
template, where ``#`` is a digit, ``%`` a nonzero digit, ``~`` a hex digit, ``^`` an uppercase letter or digit,
``&`` a lowercase letter and ``*`` any letter or digit. The fixed card and account numbers are published test numbers.
"""

from pyspark.sql import DataFrame

from tillmark.functions.expressions import literal, named_columns

_SMALL = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"
_PLACEHOLDER_ALPHABETS = {
    "#": _DIGITS,
    "%": _DIGITS[1:],
    "~": _DIGITS + "abcdef",
    "^": _SMALL.upper() + _DIGITS,
    "&": _SMALL,
    "*": _SMALL + _SMALL.upper() + _DIGITS,
}
_DATE_TEMPLATES = ["19##-0%-1#", "1#.0%.19##", "0%/2%/19##", "20##-0%-2%", "%/1#/200#"]
_NUMBER_TEMPLATES = [
    "%#-%##",
    "19##-20##",
    "% ### ###",
    "%## ### ###",
    "%#.###",
    "%.#####",
    "%# %# %#",
]
_TOKEN_TEMPLATES = ["~" * 32, "~" * 40, "~" * 64, "#" + "*" * 23]
_PASSWORD_TEMPLATES = ["~" * 18, "*" * 12, "&&&&&&##!", "&&&&&&&#"]

# Each entry is (PII kind or None for a hard negative, possible prefixes, value templates).
_EXAMPLE_TEMPLATES = [
    (
        "email",
        ["", "contact "],
        [
            "&&&&&.## [at] &&&&& [dot] com",
            "&&&&(at)&&&&&&.org",
            "&&&&& at &&&& dot net",
        ],
    ),
    (
        None,
        [""],
        ["look at the dot &&&&&", "&&&&& at a dot &&&&&&", "&&& at &&&& dot &&&&"],
    ),
    (
        "email",
        ["", "", "contact "],
        ["&&&&.&&& at &&&&&&&.com", "&&&&&## at &&&&.org", "&_&&&&&& at &&.&&&&&.edu"],
    ),
    (
        "email",
        ["contact ", "email: ", "write to "],
        ["&&&& at &&&&&&&.com", "&&&&&&& at &&&&.&&&.org"],
    ),
    (
        "email",
        ["", "contact "],
        ["&&&&& at &&&&&& [dot] com", "&&&&.&& at &&&&&(dot)org"],
    ),
    (
        None,
        ["", "it is "],
        ["available at &&&&&&&.com", "&&&& at &&&&&.org", "&&&&&& at www.&&&&&.net"],
    ),
    (
        None,
        ["", "contact ", "write to "],
        ["us at &&&&&&&.com", "them at &&&&.org", "me at &&&&.&&&&"],
    ),
    (
        None,
        ["", "contact "],
        [
            "&&&&& at 1#.3#",
            "&&&& at &&&&&&.html",
            "v%.# at %.##",
            "&&&_&&& at &&&&&.py",
        ],
    ),
    (
        "ip",
        ["", "client "],
        [
            "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
            "fe80::~~~~:~~~:~~~~:~~~~",
            "2001:db8::~~~~",
        ],
    ),
    (None, ["", "at "], ["1#:3#:0#", "%:2#:4#", "%:%:%", "0#:1#:2#:1#"]),
    (
        "card",
        ["", "card ", "## "],
        ["4111111111111111", "5555 5555 5555 4444", "3782-822463-10005"],
    ),
    (
        None,
        ["", "serial ", "order "],
        ["4111111111111112", "5555 5555 5555 4445", "978##########", "17###########"],
    ),
    (
        "phone",
        ["", "call ", "tel: "],
        ["(%##) 555-####", "%##-555-####", "+% (%##) 555-####", "%##.555.####"],
    ),
    (
        "phone",
        ["", "phone ", "Telefon "],
        ["0% ## ## ## ##", "0%# ########", "0%### ######", "+%# %## ### ###"],
    ),
    (
        "phone",
        ["call ", "mobile: ", "phone number "],
        ["%#########", "0%#########", "%## ### ###", "555-####"],
    ),
    (
        None,
        ["", "order ", "invoice ", "ticket no "],
        ["%########", "%#########", "%###########", "%###-#####"],
    ),
    (None, ["", "page ", "about "], _NUMBER_TEMPLATES),
    (
        None,
        ["", "version ", "isbn "],
        ["%.1#.##", "%#.##.####", "978-%#-####-###-#", "%##.%#.%##.%#"],
    ),
    ("national_id", ["", "SSN ", "social security number "], ["%##-##-####"]),
    ("national_id", ["SSN: ", "tax id "], ["%########", "%## ## ####"]),
    (
        "bank_account",
        ["", "IBAN "],
        ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NL91ABNA0417164300"],
    ),
    (
        None,
        ["", "serial "],
        ["XK##^^^^^^^^^^^^", "AB## #### #### ####", "DE####################"],
    ),
    (
        "birth_date",
        ["born ", "born on ", "date of birth: ", "geboren am "],
        _DATE_TEMPLATES,
    ),
    (None, ["", "updated ", "on "], _DATE_TEMPLATES),
    (
        "secret",
        ["", "key "],
        ["AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
    ),
    (
        "secret",
        ["password=", 'token = "', "api_key: ", "secret='"],
        _TOKEN_TEMPLATES + _PASSWORD_TEMPLATES,
    ),
    (
        None,
        ["", "commit ", "sha256: ", "checksum="],
        [*_TOKEN_TEMPLATES[:3], "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~"],
    ),
    (
        None,
        ["", "name=", "note: ", 'title = "', "https:"],
        ["&&&&&&&&", "//&&&&&&.org/&&&&", "&&&&&&_&&&&&&_&&&&&_v#"],
    ),
    (None, ["id=", "size: ", "build="], ["######", "*" * 12, "&&&&&&&#"]),
]


def generate_synthetic_examples(docs: DataFrame, n_examples: int = 6000) -> DataFrame:
    """Generate ``n_examples`` short texts, each with one value labelled by ``kind``, ``start`` and ``end``.

    Each value's context comes from a document selected by hash. An example with an empty hash bucket gets no passage.
    """

    def choose_by_hash(array_expr: str, seed: int) -> str:
        return f"{array_expr}[int(pmod(xxhash64(example, {seed}), size({array_expr})))]"

    def fill_template(template: str) -> str:
        hash_expr = "xxhash64(example, at, 0)"
        cases = " ".join(
            f"WHEN {literal(placeholder)} THEN substr('{alphabet}', 1 + int(pmod({hash_expr}, {len(alphabet)})), 1)"
            for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
        )
        return f"array_join(transform(split({template}, ''), (symbol, at) -> CASE symbol {cases} ELSE symbol END), '')"

    def to_sql_array(values: list[str]) -> str:
        return f"array({', '.join(map(literal, values))})"

    structs = ", ".join(
        f"named_struct('kind', string({literal(kind)}), 'leads', {to_sql_array(prefixes)}, 'masks', {to_sql_array(templates)})"
        for kind, prefixes, templates in _EXAMPLE_TEMPLATES
    )
    passages = (
        docs.selectExpr("make_valid_utf8(left(text, 60)) AS passage")
        .groupBy(*named_columns(example=f"pmod(xxhash64(passage), {n_examples})"))
        .agg(*named_columns(passage="min(passage)"))
    )
    example_parts = (
        docs.sparkSession.range(n_examples)
        .toDF("example")
        .join(passages, "example", "left")
        .selectExpr(
            "example",
            "coalesce(passage, '') AS passage",
            f"{choose_by_hash(f'array({structs})', 1)} AS form",
        )
        .selectExpr(
            "form.kind",
            f"left(passage, 30) || ' ' || {fill_template(choose_by_hash('form.leads', 2))} AS before",
            f"{fill_template(choose_by_hash('form.masks', 3))} AS value",
            f"{fill_template(choose_by_hash(to_sql_array([' ', ' ', ', ', ' ' + '#' * 16 + ' ']), 4))} || substr(passage, 31) AS after",
        )
    )
    return example_parts.selectExpr(
        "before || value || after AS text",
        "kind",
        "length(before) AS start",
        "length(before || value) AS `end`",
    )

"""Generate synthetic training data for the span model when no annotated text is available.

All names, numbers and secrets are random. Each is surrounded by filler words, with or without a
typical prefix. Non-PII values with similar formats are included as negative examples.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from zonecast.llm.pii_patterns import is_card

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Placeholder syntax: <9:3> is three digits. Likewise, <h> is hex digits, <X> uppercase letters,
# <A> uppercase letters and digits, and <a> any letters and digits. <Word> is a capitalised <word>.
_DATE_TEMPLATES = [
    "19<9:2>-0<9:1>-1<9:1>",
    "1<9:1>/0<9:1>/19<9:2>",
    "<9:1> May 19<9:2>",
    "May <9:2>, <9:4>",
]
# Each entry is (PII kind, prefixes, value formats).
_TEMPLATES = [
    (
        "email",
        ["", "", "write to ", "email: ", "contact "],
        [
            *("<word> at <word> dot com", "<word> dot <word> at <word> dot org"),
            *("<word> [at] <word> [dot] net", "<word>.<word>(at)<word>.com"),
            *("<word><9:2>[at]<word>[dot]com", "<word>.<9:2> [at] <word>.<word>.org"),
            *("<word>.<word> at <word> dot <word> dot com", "<word> @ <word>.com"),
        ],
    ),
    (
        "ip",
        ["", "from "],
        ["2001:db8:<h:4>:<h:3>:<h:4>:<h:2>:<h:4>:<h:4>", "fe80::<h:4>:<h:3>"],
    ),
    (
        "phone",
        ["", "", "call ", "call me at ", "Tel. ", "phone: "],
        [
            "(<9:3>) <9:3>-<9:4>",
            "<9:3>-<9:3>-<9:4>",
            "<9:3>.<9:3>.<9:4>",
            "1-<9:3>-<9:3>-<9:4>",
        ],
    ),
    (
        "phone",
        ["call ", "Tel. ", "phone: ", "mobile ", "fax "],
        [
            "0<9:2> <9:4> <9:4>",
            "0<9:4> <9:6>",
            "<9:10>",
            "0<9:1> <9:2> <9:2> <9:2> <9:2>",
        ],
    ),
    (
        "national_id",
        ["", "SSN ", "SSN: ", "social security number "],
        ["<9:3>-<9:2>-<9:4>"],
    ),
    ("national_id", ["passport ", "passport no. "], ["P<9:8>", "<9:9>"]),
    ("iban", ["", "IBAN ", "IBAN: ", "account "], ["<iban>", "<spaced iban>"]),
    (
        "secret",
        ["", "", "key "],
        ["AKIA<A:16>", "AKIA<X:16>", "ghp_<a:36>", "sk_live_<a:24>"],
    ),
    (
        "secret",
        [
            "password=",
            "password: ",
            "passwd=",
            'token = "',
            "token=",
            "api_key=",
            "secret: '",
        ],
        ["<h:18>", "<h:40>", "<a:12>", "<a:32>", "<word><9:2>", "<Word><9:4>"],
    ),
    (
        "name",
        ["Mr. ", "Mrs. ", "Ms ", "Dr. ", "Prof. ", "Dear ", "my name is ", "Name: "],
        ["<Word> <Word>", "<Word> <Word>", "<Word>", "<Word> <Word>-<Word>"],
    ),
    (
        "address",
        ["", "lives at ", "address: "],
        [
            "<9:2> <Word> Street",
            "<9:3> <Word> Road",
            "<9:4> <Word> <Word> Ave",
            "7 <Word> Lane",
        ],
    ),
    ("birth_date", ["born ", "born on ", "DOB: ", "date of birth "], _DATE_TEMPLATES),
]
# The patterns detect these unless adjacent values run together, so train the model on pairs.
_ADJACENT_TEMPLATES = [
    ("card", [""], ["<card>", "<card>", "<spaced card>"]),
    (
        "phone",
        [""],
        ["+1 (<9:3>) <9:3>-<9:4>", "+1-<9:3>-<9:3>-<9:4>", "+44 20 <9:4> <9:4>"],
    ),
    ("ip", [""], ["1<9:2>.<9:2>.<9:1>.1<9:2>"]),
]
_NEGATIVE_TEMPLATES = [
    (["", "", "on ", "since ", "updated "], _DATE_TEMPLATES),
    (
        ["", "version ", "License, Version ", "GPL-", "v"],
        ["<9:1>", "<9:1>.<9:1>", "1.<9:2>.<9:1>"],
    ),
    (
        ["", "in ", "Copyright (c) "],
        ["<9:4>", "<9:4>-<9:4>", "<9:2>", "<9:4> <Word> <Word>"],
    ),
    (
        ["", "$", "about ", "at "],
        ["<9:3>", "<9:3>,<9:3>", "<9:2>.<9:2>", "1<9:1>:3<9:1>:0<9:1>"],
    ),
    (
        ["", "", "order ", "ISBN "],
        ["<9:6>", "<9:9>", "<9:10>", "<9:16>", "978-3-<9:4>-<9:4>-1"],
    ),
    (
        ["", "commit ", "id: "],
        ["<h:8>", "<h:40>", "<A:8>", "<X:20> <9:1>", "<word><9:1>"],
    ),
    (
        ["", "("],
        [
            "<9:4> <9:4> <9:4> <9:4>",
            "<9:2> <9:1> <9:3> <9:2>",
            "9<9:2>.<9:3>.<9:2>.<9:3>",
        ],
    ),
    (
        ["", "the ", "at "],
        ["dot <word>", "<word> dot <word>", "@ <9:2>", "<9:2> <Word> <word>"],
    ),
]
_ALPHABETS = {
    "9": string.digits,
    "h": "0123456789abcdef",
    "X": string.ascii_uppercase,
    "A": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
}
_COMMON_WORDS = "a and at for from in is of on the to with".split()


def _random_word(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(
        rng.choice("bdfghklmnprstv") + rng.choice("aeiou") for _ in syllables
    )


def _random_card_number(rng: random.Random) -> str:
    payload = "4" + "".join(rng.choices(string.digits, k=14))
    return next(
        filter(is_card, (payload + check_digit for check_digit in string.digits))
    )


def _random_iban(rng: random.Random) -> str:
    country = rng.choice(["DE", "ES", "FR", "GB"])
    digits = rng.choices(string.digits, k=rng.randint(14, 22))
    account = rng.choice(["", "BANK"]) + "".join(digits)
    remainder = (
        int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
    )
    return f"{country}{98 - remainder:02d}{account}"


def _fill_placeholder(match: re.Match, rng: random.Random) -> str:
    name, _, length = match[1].partition(":")
    if length:
        return "".join(rng.choices(_ALPHABETS[name], k=int(length)))
    if name in ("word", "Word"):
        return _random_word(rng).capitalize() if name == "Word" else _random_word(rng)
    number = _random_card_number(rng) if name.endswith("card") else _random_iban(rng)
    return (
        " ".join(re.findall(".{1,4}", number)) if name.startswith("spaced") else number
    )


def _random_filler_words(rng: random.Random) -> list[str]:
    weights = {
        str: 12,
        str.capitalize: 2,
        str.upper: 1,
        "{},".format: 1,
        "{}.".format: 2,
    }
    formatters = rng.choices(list(weights), list(weights.values()), k=rng.randint(0, 4))
    return [
        fmt(rng.choice([_random_word(rng), rng.choice(_COMMON_WORDS)]))
        for fmt in formatters
    ]


def generated_example(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    """Return a synthetic sentence and its PII spans, if any."""
    rng = random.Random(seed)
    single_templates = [
        *_TEMPLATES,
        *((None, *template) for template in _NEGATIVE_TEMPLATES),
    ]
    templates = (
        rng.choices(_ADJACENT_TEMPLATES, k=2)
        if rng.random() < 0.15
        else [rng.choice(single_templates)]
    )
    parts, spans = _random_filler_words(rng), []
    for kind, prefixes, formats in templates:
        prefix = rng.choice(prefixes)
        value = re.sub(
            "<(.*?)>", lambda match: _fill_placeholder(match, rng), rng.choice(formats)
        )
        start = len(" ".join([*parts, prefix]))
        parts.append(
            prefix + value + (prefix[-1] if prefix.endswith(("'", '"')) else "")
        )
        spans += [(kind, start, start + len(value))] if kind else []
    parts[-1] += rng.choice(["", "", ".", ","])
    return " ".join([*parts, *_random_filler_words(rng)]), spans


def generate_examples(spark: SparkSession, n_examples: int = 3500) -> DataFrame:
    """Return a deterministic DataFrame of `n_examples` synthetic sentences as `text` and `spans`."""
    return spark.createDataFrame(
        map(generated_example, range(n_examples)), EXAMPLE_SCHEMA
    )

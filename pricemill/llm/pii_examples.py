"""Synthetic annotated sentences for training the PII span model when no labelled data is available.

Every value is randomly generated from a template; none belongs to a real person or account.
"""

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from pricemill.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, UNITS

# In a template, <c5> expands to five random characters from alphabet c. A trailing ! adds a Luhn check digit.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase + string.digits,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "b": string.ascii_letters + string.digits,
}

# Values identifiable as PII from their format alone.
UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "<l6> [at] <l7> [dot] com",
        "<l4>.<l5>(at)<l6>.org",
        "<l7> at <l5> dot net",
        "<l5><d2> {at} <l8>.co.uk",
    ],
    "ip": [
        "2001:db8:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>",
        "2001:db8::<x4>:<x3>",
        "fe80::<x4>:<x4>:<x3>:<x4>",
    ],
    "card": [
        "4<d14>!",
        "5<d14>!",
        "37<d12>!",
        "4<d3> <d4> <d4> <d3>!",
        "5<d3>.<d4>.<d4>.<d3>!",
        "37<d2>-<d6>-<d4>!",
    ],
    "phone": [
        "(<n3>) <d3>-<d4>",
        "<n3>-<d3>-<d4>",
        "<n3>.<d3>.<d4>",
        "+1 (<d3>) <d3>-<d4>",
        "+<n2> <d3> <d3> <d4>",
        "0<n1> <d2> <d2> <d2> <d2>",
    ],
    "national_id": ["<d3>-<d2>-<d4>"],
}

# Values that are PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ["<l6> at <l7>.com", "<l9> at <l5>.org"],
    "card": ["<n1><d15>", "4<d15>", "<n1><d3> <d4> <d4> <d4>", "<d4>-<d4>-<d4>-<d4>"],
    "phone": [
        "<n1><d9>",
        "<n3>-<d4>",
        "0<n2> <d7>",
        "0<n3>/<d6>",
        "<n3> <d3> <d4>",
        "6<d2> <d3> <d3>",
    ],
    "national_id": ["<d9>", "<d3> <d2> <d4>"],
    "secret": [
        "<x40>",
        "<X40>",
        "<x32>",
        "<x64>",
        "<b31><d1>",
        "<u19><d1>",
        "<l2>_<b35><d1>",
        "<d1><b41>==",
    ],
}

# Negative examples that are never PII.
NON_PII_TEMPLATES = [
    "20<d2>-0<n1>-1<d1>",
    "1<d1>.0<n1>.19<d2>",
    "0<n1>/2<d1>/20<d2>",
    "20<d2>-0<n1>-2<d1> 1<d1>:3<d1>:0<d1>",
    "19<d2>-20<d2>",
    "<n1>.<d8>",
    "<n2>.<d6>",
    "<n1> <d3> <d3>",
    "<n2>.<d3>.<d3>",
    "<n1>.<d2>.<d4>",
    "9<d2>.<d3>.<d2>.<d3>",
    "<n3>.<n3>.<n3>.<n3>",
    "978-<d1>-<d3>-<d5>-<d1>",
    "<d1> <d1> <d2> <d1> <d2> <d1> <d1> <d1>",
    "1<d12>",
    "<d7>",
    "<d12>",
    "<d24>",
    "<x2>:<x2>:<x2>:<x2>:<x2>:<x2>",
    "<x8>-<x4>-<x4>-<x4>-<x12>",
    "<l7>-<l4>-<l8>-20<d2>",
    "/<l5>/<l8>/<d4>/<l6>",
]

_EXAMPLES_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"


def generate_annotated_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` with ground-truth ``spans`` (``kind``, ``start``, ``end``). About half the rows have no PII."""
    rng = random.Random(seed)
    examples_json = json.dumps([_generate_sentence(rng) for _ in range(count)])
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(examples_json), _EXAMPLES_SCHEMA))
    )


def _generate_sentence(rng: random.Random) -> dict:
    scenario = rng.choice(["evident", "announced", "unannounced", "harmless"])
    is_pii = scenario in ("evident", "announced")
    kind, templates = rng.choice(
        list(
            (
                UNAMBIGUOUS_TEMPLATES if scenario == "evident" else AMBIGUOUS_TEMPLATES
            ).items()
        )
    )
    value = _fill_template(
        rng, rng.choice(NON_PII_TEMPLATES if scenario == "harmless" else templates)
    )

    prefix, suffix = (
        _fill_template(rng, f"<l{rng.randint(4, 9)}> <l{rng.randint(4, 9)}>")
        for _ in range(2)
    )
    if scenario == "announced" or rng.random() < 0.4:
        keyword = rng.choice(
            (CONTEXT_KEYWORDS[kind] if is_pii else NON_PII_KEYWORDS)
            .replace("?", "")
            .split("|")
        )
        prefix += " " + rng.choice([keyword, keyword.upper(), keyword.title()])
        prefix += rng.choice([" ", ": ", ' = "', "=", " is ", " no. "])
    else:
        prefix += rng.choice([" ", " ", " ", ", ", ": ", "\n"])
    if not is_pii and rng.random() < 0.2:
        suffix = rng.choice(UNITS.split("|"))
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    text = prefix + value + rng.choice([" ", " ", ". ", ", ", '" ']) + suffix
    return {"text": text, "spans": [span] if is_pii else []}


def _fill_template(rng: random.Random, template: str) -> str:
    value = re.sub(
        r"<(\w)(\d+)>",
        lambda match: "".join(rng.choices(ALPHABETS[match[1]], k=int(match[2]))),
        template,
    )
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value.replace("!", str(-luhn_sum % 10))

"""Generate synthetic training data for the PII tagger when no labelled data is available.

Fake PII values in many formats, and hard negatives that resemble them, are inserted into snippets
of the user's corpus. The tagger then learns both the formats and the corpus's non-PII text.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import bounded_sample, column
from touchline.llm.tasks import map_batches
from touchline.scratch import materialize

# Template syntax: # is a digit, % a hex digit, ^ a letter or digit and ~ a word; {n} repeats a
# character placeholder. Angle brackets mark the PII value when the template includes context.
FORMATS = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~_~##@~.~.net",
        "~.##@~#.~.com",
        "~+~@~-~.~",
        "~ at ~ dot com",
        "~ dot ~ at ~ dot org",
        "~ [at] ~ [dot] net",
        "~(at)~.com",
        "~.~[at]~.org",
        "~ (at) ~ (dot) com",
    ),
    "ip": (
        "1##.##.#.1##",
        "##.1##.1##.##",
        "1##.1##.##.#",
        "%{4}:%{4}:%{4}:%{4}:%{4}:%{4}:%{4}:%{4}",
        "2001:db8::%{4}:%{3}",
    ),
    "card": (
        "#{16}",
        "#{15}",
        "#### #### #### ####",
        "####-####-####-####",
        "#### #{6} #{5}",
        "####.####.####.####",
        "card <#{16}>",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #{7}",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "call <###-###-####>",
        "tel: <0### #{6}>",
        "phone <#{10}>",
        "mobile <0# ## ## ## ##>",
        "fax <(###) ### ####>",
    ),
    "secret": (
        'token = "<%{40}>"',
        "token: <^{32}>",
        "api_key=<^{24}>",
        "key = '<%{32}>'",
        'secret = "<^{40}>"',
        "password: <^{9}#>",
        "password=<~##^{3}>",
        "Bearer <^{36}>",
    ),
}
HARD_NEGATIVE_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#{5}",
    "#{8}",
    "#.#",
    "##.##",
    "#,###,###",
    "### ###",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##",
    "##:##:##",
    "####-####",
    "(####)",
    "(###)",
    "+##",
    "$##.##",
    "version #.#.#",
    "Version #.#.",
    "ISBN ###-#-###-#{5}-#",
    "order #{10}",
    "commit %{40}",
    "www.~.com",
    "~.org/~",
    "@~",
    "at ~",
    "at ~ at ~",
    "dot",
    '~ = "~"',
    "~-~ #.#",
    "~_~",
    "~##",
    "~~~~~~",
    "key",
    "the token",
    "call ~",
    "card",
    "~ (~)",
    "[~]",
)

_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_letters + string.digits,
}
_SNIPPET_PATTERN = r"(?U)(?<!\S)[^\s0-9@]{1,40}(?: [^\s0-9@]{1,40}){5,11}(?!\S)"
_DEFAULT_SNIPPET = "Please write to us, or look at the page if anything is unclear."


def generate_synthetic_examples(
    docs: DataFrame, rows: int = 2_000, *, text_col: str = "text"
) -> DataFrame:
    """Generate about ``rows`` examples for :func:`~touchline.llm.pii.train_pii_tagger`.

    The output is deterministic. Snippets contain no digits or ``@``, to avoid introducing
    unlabelled PII.
    """
    snippets = docs.select(
        F.regexp_extract(column(text_col), _SNIPPET_PATTERN, 0).alias("snippet")
    )
    fallback = docs.sparkSession.range(1).select(F.lit(_DEFAULT_SNIPPET))
    eligible = materialize(snippets.union(fallback).distinct()).where("snippet <> ''")
    sample = materialize(bounded_sample(eligible, rows, F.col("snippet")))
    variants = F.explode(F.sequence(F.lit(1), F.lit(max(1, rows // sample.count()))))
    return map_batches(
        sample.withColumn("variant", variants), _generate_example_batches, _SCHEMA
    )


def _generate_example_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in filter(len, batches):
        yield list(
            zip(*(_generate_example(**row) for row in batch.to_pylist()), strict=True)
        )


def _generate_example(snippet: str, variant: int) -> tuple[str, list[tuple]]:
    rng = random.Random(f"{variant} {snippet}")
    kind = rng.choice([*FORMATS, None, None, None])
    rendered = _fill_template(
        rng.choice(FORMATS[kind] if kind else HARD_NEGATIVE_FORMATS), rng
    )
    prefix, value, suffix = (
        re.split("[<>]", rendered) if "<" in rendered else ("", rendered, "")
    )
    words = snippet.split(" ")
    insert_at = rng.randint(0, len(words))
    before = " ".join([*words[:insert_at], prefix])
    after = " ".join([suffix + rng.choice(["", "", "", ".", ","]), *words[insert_at:]])
    return before + value + after, (
        [(kind, len(before), len(before + value))] if kind else []
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
        return "".join(
            rng.choices(_ALPHABETS[placeholder[1]], k=int(placeholder[2] or 1))
        )

    return re.sub(r"([#%^~])(?:\{(\d+)\})?", fill_placeholder, template)

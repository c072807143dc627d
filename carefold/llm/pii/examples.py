"""Annotated sentences to train on where no annotated corpus exists. Every value in them is made up.

Personal data in many formats stands among look-alikes, with and without a word that announces it.
The words in between come from the corpus itself if one is given.
"""

import random
import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    size,
)

from carefold.llm.pii.features import CUES, NON_PII_CUES, KEY_PREFIXES
from carefold.llm.pii.spans import (
    KINDS,
    SPANS_ARROW_TYPE,
    SPANS_SCHEMA,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from carefold.llm.training import collect_bounded_sample

# In a format, each of these characters stands for a random one of its alphabet, and ~ for a word.
_ALPHABETS = {
    "#": string.digits,
    "^": "123456789",
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.##@~#.~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
        "~ at ~ dot com",
        "~.~ @ ~.de",
    ),
    "ip": (
        "1##.^#.1##.^#",
        "^#[.]1##[.]^#[.]^",
        "2001:db8:%%%%::%%%:%%%%",
        "2%%%:%%%%:%%%%:%%%%:%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+^# ## #### ####",
        "+^##########",
        "+^# ^ ## ## ## ##",
        "+1-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0^ ## ## ## ##",
        "0^# #### ####",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE00##################",
        "DE00 #### #### #### #### ##",
        "GB00 &&&& #### #### #### ##",
        "NL00&&&&##########",
    ),
    "secret": tuple(
        prefix + body
        for prefix in KEY_PREFIXES
        for body in ("#" + "&" * 16, "#" + "*" * 35)
    ),
}
# Formats that are personal data only where a cue says so.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("##########", "###-####", "### ### ###", "0^## #######"),
    "ssn": ("#########",),
    "secret": (
        "%" * 40,
        "%" * 32,
        "%" * 64,
        "#" + "*" * 23,
        "&" * 40,
        "~##!",
        "**********",
    ),
}
_NON_PII_TEMPLATES = (
    "20##-0^-1#",
    "1#.0^.19##",
    "20##-0^-2# 1#:3#:4#",
    "19##-20##",
    "0^/1#/20##",
    "^.#.^#.####",
    "^.^.9##.^",
    "^ ### ### ###",
    "^###.####",
    "978-#-###-#####-#",
    "978##########",
    "16###########",
    "^# ^# ^# ^# ^# ^# ^# ^#",
    "19## 19## 20## 20##",
    "^#.### ^#.### ^#.###",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "https://~.com/~/~-20##/~",
    "~ at ~.com",
    "~: ~~",
    "~ = ~_~",
    "~_~_~_v#_~",
    "~@^.#.#",
    "^#####",
    "^#######",
    "#" * 24,
    "SK##&&&&&&&&&&",
    "^##-^## (20##)",
    "^#(^):^###-^###",
    "10.####/~.20##.####",
    "^##.###.###",
    "^## ^## ^## ^## ^## ^##",
    "^#.######",
)
_CUED_NON_PII_TEMPLATES = (
    "################",
    "##################",
    "###-#######-#######",
)

_PASSAGES, _PASSAGE_WORDS = 1000, 32
# A word of letters alone, which cannot itself be personal data of a kind that is looked for.
_PLAIN_WORD_PATTERN = r"(?<!\S)(\p{L}{1,24}[.,:;!?]?)(?!\S)"


def _generate_word(draw: random.Random) -> str:
    return "".join(
        draw.choice("bdfhlmnrstç") + draw.choice("aeiouaeioué")
        for _ in range(draw.randint(1, 4))
    )


def _fill_template(layout: str, draw: random.Random) -> str:
    return "".join(
        _generate_word(draw) if mark == "~" else draw.choice(_ALPHABETS.get(mark, mark))
        for mark in layout
    )


def _generate_pii_value(kind: str, draw: random.Random) -> str:
    """A value of the kind. Half of the card numbers keep a wrong check digit: a mistyped one is still private."""
    value = _fill_template(draw.choice(_PII_TEMPLATES[kind]), draw)
    if kind == "card" and draw.random() < 0.5:
        completed = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in completed if passes_luhn(extract_digits(number))
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if kind == "iban"
        else value
    )


def _generate_mention(
    draw: random.Random, words: Iterator[str]
) -> tuple[str | None, str, str]:
    """A kind or none, a cue or none, and a value."""
    chance = draw.random()
    harmless = draw.choice(("", draw.choice(NON_PII_CUES)))
    if chance < 0.45:
        kind = draw.choice((*KINDS, "card", "phone"))
        return (
            kind,
            draw.choice(("", draw.choice(CUES[kind]))),
            _generate_pii_value(kind, draw),
        )
    if chance < 0.7:
        kind = draw.choice(list(_AMBIGUOUS_TEMPLATES))
        value = _fill_template(draw.choice(_AMBIGUOUS_TEMPLATES[kind]), draw)
        return draw.choice(
            ((kind, draw.choice(CUES[kind]), value), (None, harmless, value))
        )
    if chance < 0.74:
        return (
            None,
            draw.choice(NON_PII_CUES),
            _fill_template(draw.choice(_CUED_NON_PII_TEMPLATES), draw),
        )
    if chance < 0.8:
        long_word = draw.choice(
            (max(islice(words, 3), key=len), _fill_template("~~~", draw))
        )
        return None, draw.choice(CUES["secret"]), long_word
    return None, harmless, _fill_template(draw.choice(_NON_PII_TEMPLATES), draw)


def made_up_sentence(
    seed: int, passages: Sequence[Sequence[str]] = ()
) -> tuple[str, list[Span]]:
    """A repeatable sentence, planted in one of the ``passages`` or among invented words, and its personal data."""
    draw, text, spans = random.Random(seed), "", []
    words = (
        cycle(passages[seed % len(passages)])
        if passages
        else iter(lambda: _generate_word(draw), None)
    )
    for _ in range(3):
        kind, cue, value = _generate_mention(draw, words)
        text += "".join(
            word + " " for word in islice(words, draw.choice((0, 1, 3, 6, 8)))
        )
        opening, closing = draw.choice(
            ((" ", ""), (": ", ""), (" is ", ""), (' = "', '"'), ("=", ""))
        )
        text += cue + opening if cue else ""
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + (closing if cue else "") + draw.choice((" ", " ", ", "))
    return text, spans


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, passages: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """``count`` sentences as ``doc_id, text, spans``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(made_up_sentence(seed, passages) for seed in batch["id"].to_pylist()),
                strict=True,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["id"],
                    "text": list(texts),
                    "spans": pa.array(spans, SPANS_ARROW_TYPE),
                }
            )

    schema = f"doc_id long, text string, spans {SPANS_SCHEMA}"
    return spark.range(count, numPartitions=count // 1000 + 1).mapInArrow(write, schema)


def generate_examples_from_corpus(
    docs: DataFrame, count: int = 4000, seed: int = 0
) -> DataFrame:
    """:func:`made_up_examples` planted in a stretch of 32 plain words from each of 1,000 random documents at most."""
    words = regexp_extract_all(make_valid_utf8("text"), lit(_PLAIN_WORD_PATTERN))
    start = pmod(F.hash("text"), greatest(size(words) - _PASSAGE_WORDS, lit(1))) + 1
    passages = collect_bounded_sample(
        docs, F.slice(words, start, _PASSAGE_WORDS), _PASSAGES, seed
    ).to_pylist()
    return generate_synthetic_examples(
        docs.sparkSession, count, [passage for passage in passages if passage]
    )

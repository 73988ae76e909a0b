"""Generate synthetic PII training data for corpora without manual labels.

Passages sampled from the corpus give the tagger in-domain context. Synthetic PII is inserted into
them in a variety of formats, along with similar-looking non-PII values as hard negatives. All values
are randomly generated rather than taken from real people.
"""

from __future__ import annotations

import itertools
import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.chance import random_bucket, uniform
from skerry.llm.pii.patterns import Span, extract_digits, luhn_sum, find_pattern_spans
from skerry.llm.rows import to_valid_utf8
from skerry.runtime import create_small_df

EXAMPLES = 4000
PASSAGE_CHARS = 120
LABELLED_SCHEMA = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"

# Placeholders: # is a digit, ^ a hex digit, ~ a letter or digit, and braces name a field for `_random_field`.
# The markers ‹ and › delimit the PII span.
FORMATS = {
    "email": (
        "‹{word}@{word}.{ending}›",
        "‹{word}.##@{word}#.{word}.{ending}›",
        "‹{word} [at] {word} [dot] {ending}›",
        "‹{word}.{word}(at){word}.{ending}›",
        "‹{word}[at]{word}.{ending}›",
        "‹{word} at {word} dot {ending}›",
    ),
    "ip": (
        "‹{byte}.{byte}.{byte}.{byte}›",
        "‹2001:db8:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^›",
        "‹2001:db8::^^^^:^^^^›",
    ),
    "card": (
        "‹################›",
        "‹#### #### #### ####›",
        "‹####.####.####.####›",
        "card ‹####-####-####-####› ##/##",
    ),
    "phone": (
        "‹+# (###) ###-####›",
        "‹+## ## #### ####›",
        "‹(###) ###-####›",
        "‹###-###-####›",
        "‹###.###.####›",
        "‹0# ## ## ## ##›",
        "{calling} ‹0### ### ####›",
        "{calling} ‹0#########›",
    ),
    "name": (
        "{title} ‹{Word}›",
        "{title} ‹{Word} {Word}›",
        "Dear ‹{Word} {Word}›,",
        "my name is ‹{Word} {Word}›",
        "Name: ‹{Word} {Word}›",
        "Regards, ‹{Word} {Word}›",
    ),
    "ssn": ("‹###-##-####›", "SSN ‹### ## ####›", "SSN: ‹#########›"),
    "secret": (
        '{secret} = "‹{hex}›"',
        '{secret} = "‹{code}›"',
        "{secret}: ‹{code}›",
        "{secret}=‹{hex}›",
        "Bearer ‹{code}›",
    ),
    None: (
        "####-##-##",
        "##.##.####",
        "#/##/####",
        "##:##:##",
        "$#,###.##",
        "#.##%",
        "####",
        "(####)",
        "###-###",
        "## ### ###",
        "+##",
        "#.##.#",
        "version #.#.####.#",
        "9##.###.##.9##",
        "order ##########",
        "################",
        "ISBN 978-#-###-#####-#",
        "{hex}",
        "commit {hex}",
        '{word} = "{word}"',
        "{Word} {Word}",
        "@{word}",
        "{secret} {word}",
        "{calling} {word}",
        "https://{word}.{word}.{ending}/{word}/####",
    ),
}
_CHOICES = {
    "ending": ("com", "org", "net", "de"),
    "title": (
        "Mr.",
        "Mr",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Dr",
        "Prof.",
        "Herr",
        "Frau",
        "Madame",
    ),
    "calling": ("Tel.", "Tel:", "phone", "Phone:", "fax", "call"),
    "secret": ("token", "api_key", "secret", "password"),
}
_ALPHABETS = {
    "#": string.digits,
    "^": "0123456789abcdef",
    "~": string.ascii_letters + string.digits,
}


def _random_field(name: str, rng: random.Random) -> str:
    if name in _CHOICES:
        return rng.choice(_CHOICES[name])
    if name == "byte":
        return str(rng.randrange(256))
    if name in ("hex", "code"):
        return (
            "^" * rng.choice((24, 32, 40, 64))
            if name == "hex"
            else "#" + "~" * rng.randint(10, 44)
        )
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
    return word.title() if name == "Word" else word


def _fill_template(kind: str | None, template: str, rng: random.Random) -> str:
    template = re.sub(r"{(\w+)}", lambda match: _random_field(match[1], rng), template)
    filled = re.sub("[#^~]", lambda match: rng.choice(_ALPHABETS[match[0]]), template)
    if kind != "card":
        return filled
    return re.sub(
        r"(‹.*)[0-9]›",
        lambda match: f"{match[1]}{-luhn_sum([*extract_digits(match[1]), 0]) % 10}›",
        filled,
    )


def generate_labelled_example(
    passage: str, rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert one synthetic value at a random word boundary and return the text with all its PII spans."""
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in FORMATS.items()
            for template in templates
        ]
    )
    words = re.sub("[‹›]", "", passage).split(" ")
    words.insert(rng.randint(0, len(words)), _fill_template(kind, template, rng))
    marked_text = " ".join(words)
    text = re.sub("[‹›]", "", marked_text)
    if kind is None:
        return text, find_pattern_spans(text)
    inserted = Span(kind, marked_text.index("‹"), marked_text.index("›") - 1)
    return text, [
        inserted,
        *(
            span
            for span in find_pattern_spans(text)
            if span.end <= inserted.start or span.start >= inserted.end
        ),
    ]


def generate_labelled_examples(
    docs: DataFrame, num_examples: int = EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate `num_examples` rows of `LABELLED_SCHEMA` from at most that many passages sampled from `docs`."""
    start = 1 + random_bucket(
        F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1)), seed, "passage", "text"
    )
    sample_key = uniform(seed, "example", "text")
    sampled_df = docs.filter(
        F.col("text").isNotNull()
        & (sample_key < 2 * num_examples / max(docs.count(), 1))
    )
    passages = sampled_df.select(
        sample_key.alias("draw"),
        to_valid_utf8(F.substring("text", start.cast("int"), PASSAGE_CHARS)),
    )
    passages = [
        passage
        for _, passage in passages.distinct()
        .orderBy("draw")
        .limit(num_examples)
        .collect()
    ]
    rng = random.Random(seed)
    rows = (
        generate_labelled_example(passage, rng)
        for passage in itertools.islice(itertools.cycle(passages), num_examples)
    )
    return create_small_df(docs.sparkSession, rows, LABELLED_SCHEMA)

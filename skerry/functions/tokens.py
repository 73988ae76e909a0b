"""Text tokenization and detokenization.

Replacements are applied as left-to-right passes in a fixed order. A single regular expression would
be shorter but would treat consecutive spaces and punctuation differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as standalone tokens, in replacement order.
PUNCTUATION = ";-$:,.?!&\n"

WORD_WINDOW = 10
CHAR_WINDOW = 100
BATCH_SIZE = 480


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _collapse_spaces(text: Column) -> Column:
    return _replace(text, "  ", " ")


def split_characters(text: Column | str) -> Column:
    """Split text into Unicode code points; empty text gives an empty array."""
    return F.when(F.octet_length(text) == 0, F.array()).otherwise(F.split(text, ""))


def flatten_lines(text: Column) -> Column:
    """Flatten text to one line by collapsing double newlines, then replacing newlines with spaces."""
    return _replace(_replace(text, "\n\n", "\n"), "\n", " ")


def tokenize_script(text: Column) -> Column:
    """Split text into word, punctuation, newline and blank-line tokens, in order. Empty tokens are kept."""
    for punct in PUNCTUATION:
        text = _collapse_spaces(_replace(text, punct, f" {punct} "))
    return F.split(_replace(text, "\n \n", "\n\n"), " ")


def prompt_tokens(text: Column) -> Column:
    """Tokenize a prompt, leaving punctuation attached to the text that directly follows it.

    A blank line (two newlines) is treated as a single symbol, so in a run of newlines only an
    unpaired final one counts as a newline.
    """
    for punct in PUNCTUATION.removesuffix("\n"):
        text = _collapse_spaces(_replace(text, punct, f" {punct}"))
    text = _collapse_spaces(F.regexp_replace(text, r"(?<!\n)((?:\n\n)*+)\n", "$1 \n"))
    return F.split(_collapse_spaces(_replace(text, "\n\n", " \n\n")), " ")


def detokenized(spaced: Column) -> Column:
    """Detokenize space-joined tokens by removing the space before punctuation and after newlines."""
    for punct in PUNCTUATION:
        spaced = _replace(spaced, f" {punct}", punct)
    return _replace(spaced, "\n ", "\n")


def last_tokens(tokens: Column, length: int = WORD_WINDOW) -> Column:
    """Return the last `length` tokens, left-padded with newlines if there are fewer."""
    return F.slice(
        F.concat(F.array_repeat(F.lit("\n"), length), tokens), -length, length
    )


def last_characters(text: Column, length: int = CHAR_WINDOW) -> Column:
    """Return the last `length` characters, left-padded with newlines if there are fewer."""
    return F.lpad(F.right(text, F.lit(length)), length, "\n")

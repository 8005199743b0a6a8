"""Counts that describe a text, from built-in functions alone and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
_CHARACTER_CLASSES = {
    "n_symbols": SYMBOL_PATTERN,
    "n_upper": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_punctuation": r"\p{P}",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Most of a text, and in none of the character classes.
_LOWERCASE_OR_SPACE_PATTERN = "[a-z ]+"
_PLACE_BITS = 32


def with_counts(rows: DataFrame) -> DataFrame:
    """Replace the column `text` by the `COUNTS`, all 0 for a null text.

    Words are runs of anything but white space, and `word_chars` counts their code points. Only
    lines with a word count; `n_dup_lines` of them equal an earlier one. `n_repeat_words` words lie
    in a three-word window that the text has more than once.
    """
    others = [name for name in rows.columns if name != "text"]
    text = coalesce("text", lit(""))
    # Each array is a column of its own, so that it is made once and not once per element that reads it.
    parts = rows.withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            "marked": regexp_replace(text, _LOWERCASE_OR_SPACE_PATTERN, ""),
        }
    )
    parts = parts.withColumn("keys", _window_keys(col("words")))
    parts = parts.withColumn(
        "windows",
        _sorted_windows(col("words"), _positions_with_duplicate_hash(col("keys"))),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        **{
            name: regexp_count("marked", lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    return parts.select(
        *others, *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
    )


def _window_keys(words: Column) -> Column:
    """For each three-word window a number, with a hash in its upper bits and the window's place below; sorted."""
    firsts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))

    def key(first: Column, place: Column) -> Column:
        return shiftleft(
            xxhash64(first, words[place + 1], words[place + 2]), _PLACE_BITS
        ).bitwiseOR(place)

    return sort_array(transform(firsts, key))


def _positions_with_duplicate_hash(keys: Column) -> Column:
    """Only the windows at these places can repeat, so all others need never be compared as text."""

    def shares_hash(key: Column, rank: Column) -> Column:
        before, after = (
            shiftright(key.bitwiseXOR(get(keys, rank + step)), _PLACE_BITS)
            for step in (-1, 1)
        )
        return (before == 0) | (after == 0)

    return transform(
        F.filter(keys, shares_hash),
        lambda key: key.bitwiseAND(2**_PLACE_BITS - 1).cast("int"),
    )


def _sorted_windows(words: Column, places: Column) -> Column:
    """The three-word windows that start at the places, each with its place, equal windows side by side."""

    def window(place: Column) -> Column:
        joined = concat_ws(" ", words[place], words[place + 1], words[place + 2])
        return struct(joined.alias("words"), place.alias("place"))

    return sort_array(transform(places, window))


def _count_repeated_words(windows: Column) -> Column:
    def has_twin(window: Column, rank: Column) -> Column:
        return (window.words == get(windows, rank - 1).words) | (
            window.words == get(windows, rank + 1).words
        )

    places = transform(
        F.filter(windows, has_twin),
        lambda window: sequence(window.place, window.place + 2),
    )
    return size(array_distinct(flatten(places)))

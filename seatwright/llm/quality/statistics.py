"""Counts that describe a text, from built-in functions alone. Nothing is shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwright.llm.support.documents import text_or_empty, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# What each share counts, and out of what.
PERCENT_METRICS = {
    "symbol_percent": ("n_symbols", "word_chars"),
    "capital_percent": ("n_capitals", "word_chars"),
    "digit_percent": ("n_digits", "word_chars"),
    "words_per_100_chars": ("n_words", "word_chars"),
    "repeat_word_percent": ("n_repeat_words", "n_words"),
    "distinct_word_percent": ("n_distinct_words", "n_words"),
    "lines_per_100_words": ("n_lines", "n_words"),
    "dup_line_percent": ("n_dup_lines", "n_lines"),
}


def percent_metric(name: str) -> Column:
    """One of the ``SHARES`` as a whole number from 0 to 100, rounded down. It is 0 out of 0."""
    part, whole = PERCENT_METRICS[name]
    return F.expr(f"100 * {part} div greatest({whole}, 1)")


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _sorted_windows(words: Column) -> Column:
    """All runs of three words with their start, sorted so that equal ones are neighbours."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    parts = [F.slice(words, at + 1, count).alias(f"word{at}") for at in range(3)]
    starts = F.slice(F.sequence(F.lit(0), count), 1, count).alias("start")
    return F.sort_array(F.arrays_zip(*parts, starts))


def _count_repeat_words(windows: Column) -> Column:
    def equals(window: Column, other: Column) -> Column:
        first, second, third = (
            window[f"word{at}"] == other[f"word{at}"] for at in range(3)
        )
        return third & second & first

    def has_twin(window: Column, at: Column) -> Column:
        return equals(window, F.get(windows, at - 1)) | equals(
            window, F.get(windows, at + 1)
        )

    starts = F.filter(windows, has_twin)["start"]
    return F.size(
        F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + 2))))
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add counts of each whole text. Words end at ASCII white space, and lines at line feeds.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words.
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_digits``.
    - ``n_lines`` with a word, and ``n_dup_lines``, those equal to an earlier one.
    - ``n_repeat_words``: the words in runs of three that the text has more than once.

    All are 0 for a null or empty text. Rows are independent, so repeated rows repeat and an empty
    table stays empty.
    """
    text = text_or_empty()
    words, lines, windows, counts = (
        unique_column_name(docs, name)
        for name in ("words", "lines", "windows", "counts")
    )
    statistics = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_chars(text, "#*$%&|<>"),
        "n_capitals": _count_chars(text, r"\p{Lu}"),
        "n_digits": _count_chars(text, "0-9"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(F.col(windows)),
    }
    record = F.struct(
        *(count.cast("long").alias(name) for name, count in statistics.items())
    )
    # The generator stops a later filter from being pushed below these columns, where it would
    # split the text anew for every word.
    return (
        docs.withColumn(words, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            lines, F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn(windows, _sorted_windows(F.col(words)))
        .withColumn(counts, F.explode(F.array(record)))
        .drop(words, lines, windows, *statistics)
        .select("*", f"{counts}.*")
        .drop(counts)
    )

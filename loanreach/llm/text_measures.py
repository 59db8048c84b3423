"""Exact counts of words, symbols and repetition in each whole text, from built-in functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from loanreach.llm.frames import select_keyed_texts
from loanreach.llm.texts import SPACE, WORD, text_or_empty

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 3

# The basic counts of a table named documents, in DuckDB's dialect.
TEXT_MEASURES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD}') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{WORD}')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[{SPACE}]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '{SYMBOL}')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words
FROM texts LEFT JOIN covered USING (doc_id)
"""


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and these counts for every row; a null text counts as empty.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, lines with a word that
    equal an earlier line; ``n_repeat_words``, words in any three-word window that occurs more than once;
    ``n_lines`` with a word; ``n_non_letters`` and ``n_capitals`` among the word characters;
    ``n_letterless_words``; ``n_exclamations``; and ``n_sentences``.
    """
    text = col("text")

    def matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    # Each array is a column of its own, or it would be worked out again for every element that refers to it.
    parts = (
        select_keyed_texts(docs)
        .withColumn("text", text_or_empty())
        .withColumn("words", regexp_extract_all(text, lit(WORD), 0))
        .withColumn("windows", _sorted_windows(col("words")))
        .withColumn("repeats", _repeated_positions(col("windows")))
        .withColumn("lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD)))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": matches(SYMBOL),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeats")),
        "n_lines": size("lines"),
        "n_non_letters": matches(rf"[^a-z{SPACE}\p{{L}}\p{{M}}]"),
        "n_capitals": matches(r"\p{Lu}"),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_exclamations": matches("!"),
        "n_sentences": matches(r"[.?!](?<![.?!].)(?=\s++[\p{Lu}\p{Lo}]|\s*+\z)"),
    }
    return parts.select(
        "doc_id",
        "text_key",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _sorted_windows(words: Column) -> Column:
    """Every window of words with its place, sorted so that equal windows are neighbours."""
    n_windows = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    shifted = [
        F.slice(words, step + 1, n_windows).alias(f"word{step}")
        for step in range(WINDOW_WORDS)
    ]
    places = F.slice(sequence(lit(0), n_windows), 1, n_windows).alias("place")
    return sort_array(arrays_zip(*shifted, places))


def _repeated_positions(windows: Column) -> Column:
    """The places, in order, of the sorted windows that equal a neighbour."""

    def both_places(window: Column, index: Column) -> Column:
        following = get(windows, index + 1)
        same = lit(True)
        for step in reversed(range(WINDOW_WORDS)):
            same &= window[f"word{step}"] == following[f"word{step}"]
        return when(same, array(window["place"], following["place"]))

    return sort_array(
        array_distinct(flatten(array_compact(transform(windows, both_places))))
    )


def _count_covered_words(places: Column) -> Column:
    """Each window adds its words up to the start of the next one."""
    added = transform(
        places,
        lambda place, index: least(get(places, index + 1) - place, lit(WINDOW_WORDS)),
    )
    return aggregate(added, lit(0), lambda total, words: total + words)

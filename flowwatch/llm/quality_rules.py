"""Quality rules for documents, compiled from a table of thresholds into one projection.

Every measure is a built-in expression over the text, so the whole table is
judged where the rows are read: nothing is shuffled and no Python runs.

Null and empty texts have no words; every count is 0 and they are rejected.
Equal rows get equal results. A text of any length is measured whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm.shared import SPACES, read_table, words_of

#: Marks that prose seldom holds; markup, tables and mangled text are full of them.
SYMBOLS = "#*$%&|<>"

#: Common function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "are", "on", "be", "this",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "en", "est", "dans", "pour", "du",
    "der", "die", "das", "und", "ein", "eine", "zu", "den", "von", "mit", "ist", "nicht", "auf",
    "el", "los", "las", "y", "se", "del", "por", "con", "no", "su", "para", "al",
)

#: Words in a window that must not come back within one text.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure``, SQL over the measured columns, is within the bounds."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        value = F.expr(self.measure)
        bounds = [value >= self.least] if self.least is not None else []
        bounds += [value <= self.most] if self.most is not None else []
        out = F.lit(True)
        for bound in bounds:
            out = out & bound
        return F.coalesce(out, F.lit(False))


#: Rules whose failure rejects a document outright.
BASE_RULES = (
    Rule("enough words", "n_words", least=20),
    Rule("few repeated passages", "100 * n_repeat_words - 30 * n_words", most=0),
)

#: The thresholds for ordinary prose.
RULES = (
    Rule("word length", "try_divide(word_chars, n_words)", least=2, most=12),
    Rule("symbols per word", "try_divide(n_symbols, n_words)", most=0.1),
    Rule("exclamation marks per word", "try_divide(n_exclamations, n_words)", most=0.1),
    # The stop words are those of languages in Latin letters. In other scripts a letter has two bytes or more.
    Rule("stop words per word",
         "CASE WHEN octet_length(text) > 1.4 * char_length(text) THEN 1 ELSE try_divide(n_stop_words, n_words) END", least=0.04),
    Rule("words equal to the one before", "try_divide(n_doubled_words, n_words)", most=0.3),
    Rule("repeated lines", "try_divide(n_dup_lines, n_lines)", most=0.3),
)


def _count_of(chars: str) -> Column:
    text = F.col("text")
    return (F.char_length(text) - F.char_length(F.translate(text, chars, ""))).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` packed into the column ``doc``, with the measures of its text beside it.

    Repeated passages are found by hashing every window of eight words. Only
    a text with a hash that comes twice pays for the rest: its windows are
    sorted by hash, those equal to a neighbour are kept, and each adds the
    words that the one before it didn't cover. The words of a window are
    fetched one by one, as ``slice`` copies the whole array each time.
    """
    text = F.col("text")
    blank = SPACES.replace("\n", "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, blank, "") != "")
    marks = SPACES + ".,;:!?"
    spaced = F.translate(text, marks + ascii_uppercase, " " * len(marks) + ascii_lowercase)
    return (
        docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumns({"words": words_of(text), "lines": lines})
        .withColumns({
            "windows": F.expr(
                f"CASE WHEN size(words) > {WINDOW} THEN transform(sequence(0, size(words) - {WINDOW}),"
                f" i -> xxhash64({', '.join(f'get(words, i + {k})' for k in range(WINDOW))})) END"),
            "n_words": F.size("words").cast("long"),
            "word_chars": F.char_length(F.translate(text, SPACES, "")).cast("long"),
            "n_symbols": _count_of(SYMBOLS),
            "n_exclamations": _count_of("!"),
            "n_stop_words": F.size(F.filter(F.split(spaced, " "), lambda w: w.isin(*STOP_WORDS))).cast("long"),
            "n_doubled_words": F.size(F.expr("filter(words, (w, i) -> w = get(words, i - 1))")).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        })
        .withColumn("by_hash", F.expr(
            "CASE WHEN size(array_distinct(windows)) < size(windows)"
            " THEN sort_array(transform(windows, (key, at) -> struct(key, at))) END"))
        .withColumn("repeats", F.expr(
            "sort_array(transform(filter(transform(by_hash, (x, i) -> struct(x.at,"
            " coalesce(i > 0 AND get(by_hash, i - 1).key = x.key, false)"
            " OR coalesce(get(by_hash, i + 1).key = x.key, false) AS twice)), x -> x.twice), x -> x.at))"))
        .withColumn("n_repeat_words", F.expr(
            f"coalesce(aggregate(repeats, struct(0L AS words, -{WINDOW} AS last),"
            f" (s, at) -> struct(s.words + least({WINDOW}, at - s.last) AS words, at AS last), s -> s.words), 0L)"))
    )


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to the measured documents."""
    def all_hold(table: tuple[Rule, ...]) -> Column:
        out = F.lit(True)
        for rule in table:
            out = out & rule.holds()
        return out

    return measured(docs).withColumn("base_failed", ~all_hold(BASE_RULES)).withColumn(
        "kept", ~F.col("base_failed") & all_hold(rules))


def passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns they came with.

    A filter would be moved below the projections and repeat the measures
    within each other; a generator that gives one row or none stays in place.
    """
    return judged(docs, rules).select(F.inline(F.when(F.col("kept"), F.array("doc"))))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    return judged(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

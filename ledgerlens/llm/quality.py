"""Quality rules: a threshold table compiled into one Spark projection.

Every measure is a column expression over the text, every rule a row of
``RULES``, and the verdict one boolean expression built from them. No user
function runs.

Words are runs of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "was", "on", "be", "by",
    "der", "die", "das", "und", "von", "zu", "den", "mit", "ist", "nicht", "ein", "eine", "im", "für",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "dans", "pour", "en",
    "el", "los", "las", "y", "por", "con", "para", "del", "se", "una",
)

# (name, measure, lowest value kept, highest value kept); NULL leaves a side open.
RULES = (
    ("word_length", "try_divide(word_chars, n_words)", 2.0, 15.0),
    ("symbol_ratio", "try_divide(n_symbols, n_words)", None, 0.1),
    ("stop_words", "try_divide(n_stop_words, n_words)", 0.02, None),
    ("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", None, 0.5),
)


def words_of(text: Column) -> Column:
    """The words of a text; an empty array for an empty or NULL one."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more.

    ``windows`` is the sorted array of (hash, position) of all 3-word windows,
    so that equal windows are neighbours.
    """
    def at(i: Column) -> Column:
        return F.get(windows, i)["h"]

    found = F.filter(F.transform(windows, lambda w, i: F.when(
        (w["h"] == at(i - 1)) | (w["h"] == at(i + 1)), w["i"])), lambda i: i.isNotNull())
    return F.size(F.array_distinct(F.flatten(F.transform(found, lambda i: F.array(i, i + 1, i + 2)))))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules compare; a NULL text counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier line), n_repeat_words
    (words in 3-word windows found at least twice) and n_stop_words. Columns
    of these names are replaced. Windows are compared by 64-bit hashes of
    their three words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    own = "_"
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    words, lines, hashes, windows = (own + name for name in ("words", "lines", "hashes", "windows"))

    def word(i: Column) -> Column:
        return F.get(F.col(words), i)

    step = docs.withColumn(words, words_of(F.col(text))).withColumn(
        lines, F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""))
    step = step.withColumn(hashes, F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))))
    # Only a text with a repeated window has its windows sorted.
    step = step.withColumn(windows, F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(
        F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.regexp_replace(body, SPACE + "+", "")),
        "n_symbols": F.length(body) - F.length(F.regexp_replace(body, SYMBOLS + "+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(F.col(windows).isNull(), 0).otherwise(repeated_words(F.col(windows))),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
    }
    return step.withColumns({k: v.cast("long") for k, v in counts.items()}).drop(words, lines, hashes, windows)


def verdict(rules: tuple = RULES) -> Column:
    """One expression that is true when every measure lies within its rule's bounds."""
    kept = F.lit(True)
    for _, value, low, high in rules:
        for bound, sign in ((low, ">="), (high, "<=")):
            if bound is not None:
                kept = kept & F.coalesce(F.expr(f"({value}) {sign} {bound}D"), F.lit(False))
    return kept


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple = RULES) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    A text of under 50 words, or with over half of its words in repeated
    windows, fails the base check and is never kept, whatever the table says.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure(docs, text).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words")

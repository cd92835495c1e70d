"""Rule-based quality filter: repetition counts and distribution divergence.

Every document is measured with built-in functions. Beside the fixed length
and repetition rules, its characters and its common words are compared with
the language it is filed under, whose reference is the sum of these histograms
over all its documents. A text whose Jensen-Shannon distance to the reference
is large (tables, symbol noise, keyword lists, another language) is rejected,
unless it is too short for its histogram to say much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.columns import words
from deskpulse.llm.storage import stored

_WORD = r"[^\x20\x09-\x0D]"
#: Character classes of the histogram; white space and all other characters are two more.
_CLASSES = {"n_symbols": r"[#*$%&|<>]", "n_marks": r"[0-9.,;:!?'\"(){}/=_@+-]"}

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
COMMON_WORDS = 12  # of each language, all short: the words it repeats most
_MOST_LETTERS = 6
#: Largest distances of a kept document, and the least words it needs to be measured.
MAX_CHARACTER_DISTANCE, MIN_WORDS_FOR_CHARACTERS = 0.25, 50
MAX_WORD_DISTANCE, MIN_WORDS_FOR_WORDS = 0.42, MIN_WORDS

def _total(counts: Column | str) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words covered by three-word windows that
    occur twice or more in the text. Only texts with such a window sort theirs."""
    window = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    df = df.withColumn("_windows", F.slice(window, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    df = df.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.filter("_sorted", lambda x, k: F.get("_sorted", k - 1)["h"].eqNullSafe(x["h"]) | F.get("_sorted", k + 1)["h"].eqNullSafe(x["h"]))
    df = df.withColumn("_again", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.transform("_again", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("_again", k + 1) - i, F.lit(3))))
    return df.withColumn("n_repeat_words", F.coalesce(_total(covered), F.lit(0).cast("bigint"))).drop("_windows", "_sorted", "_again")


def common_words(docs: DataFrame, count: int = COMMON_WORDS) -> DataFrame:
    """Per ``lang``: its most frequent short words as ``common``, from
    frequency sketches of bounded size over every document."""
    short = F.filter(words("text"), lambda w: (F.length(w) <= _MOST_LETTERS))
    top = docs.select("lang", F.explode(short).alias("word")).groupBy("lang").agg(F.expr(f"approx_top_k(word, {count}, 10000)").alias("top"))
    return top.select("lang", F.array_sort(F.transform("top", lambda x: x["item"])).alias("common"))


def measure(docs: DataFrame, common: DataFrame) -> DataFrame:
    """One row of counts per document, with its key columns. A language without
    short words has no common ones."""
    df = docs.withColumns({"text": F.coalesce("text", F.lit("")), "lang": F.coalesce("lang", F.lit(""))})
    df = df.join(common, "lang", "left").withColumns({"words": words("text"), "common": F.coalesce("common", F.array().cast("array<string>"))})
    df = _with_repeated_words(df).withColumn("_lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(_WORD)))
    df = df.withColumn("_known", F.filter("words", lambda w: F.array_contains("common", w)))
    counts = {"n_words": F.size("words").cast("bigint"), "word_chars": F.length(F.array_join("words", "")).cast("bigint")}
    counts |= {name: F.regexp_count("text", F.lit(pattern)).cast("bigint") for name, pattern in _CLASSES.items()}
    counts["n_dup_lines"] = (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")
    counts["n_chars_all"] = F.length("text").cast("bigint")
    counts["word_counts"] = F.transform("common", lambda w: (F.size("_known") - F.size(F.array_remove("_known", w))).cast("bigint"))
    return df.withColumns(counts).drop("words", "_known", "_lines", "common", "text")


def _histograms(df: DataFrame) -> DataFrame:
    """Turn the counts into two arrays that each hold every character or word once."""
    classes = [F.col(c) for c in _CLASSES]
    space = F.col("n_chars_all") - F.col("word_chars")
    known = _total("word_counts")
    return df.withColumns({"characters": F.array(*classes, space, F.col("word_chars") - sum(classes[1:], classes[0])),
                           "common": F.concat("word_counts", F.array(F.col("n_words") - known))})


def _distance(own: Column, other: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two arrays of counts."""
    def share(counts):
        total = _total(counts)
        return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))

    def part(p, q):
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(share(own), share(other), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, its counts, both distances, ``base_failed``
    and ``kept``.

    NULL text counts as empty and fails for its length. A NULL ``lang`` is a
    language of its own. Repeated rows give repeated rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    counts = _histograms(stored(measure(docs, stored(common_words(docs), "common-words")), "text-counts"))
    # An array of known length, summed place by place.
    reference = counts.groupBy("lang").agg(
        F.array(*[F.sum(F.get("characters", F.lit(k))) for k in range(len(_CLASSES) + 2)]).alias("all_characters"),
        F.filter(F.array(*[F.sum(F.get("common", F.lit(k))) for k in range(COMMON_WORDS + 1)]), lambda x: x.isNotNull()).alias("all_common"))
    judged = counts.join(stored(reference, "language-references"), "lang", "left").withColumns({
        "character_distance": _distance(F.col("characters"), F.col("all_characters")), "word_distance": _distance(F.col("common"), F.col("all_common"))})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    odd = (F.col("n_words") >= MIN_WORDS_FOR_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
    odd = odd | ((F.col("n_words") >= MIN_WORDS_FOR_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & ~F.coalesce(odd, F.lit(False))).alias("kept"), "character_distance", "word_distance")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of the ``documents`` table."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))

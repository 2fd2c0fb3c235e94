"""Rule-based document quality: simple counts, then the distance between a
document's letters and words and those usual for a language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import map_texts, stored
from kestrel.sources.tables import read_table

# Frequent function words by language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on", "not", "he", "this", "are"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su", "para", "es", "al"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "a", "par", "plus", "pas", "au"],
}
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
MIN_WORDS = 50
# Words from which a text must hold common ones; shorter ones may lack them by chance.
MIN_WORDS_FOR_COMMON = 300


def _byte_classes() -> np.ndarray:
    """Class of each byte: 0 lower-case letter (or any character beyond
    ASCII), 1 upper-case letter, 2 digit, 3 white space, 4 symbol, 5 other
    punctuation, 6 control, 7 continuation byte (part of a counted character)."""
    kind = np.full(256, 6)
    for b in range(33, 127):
        c = chr(b)
        kind[b] = 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 5
    kind[list(SYMBOLS)], kind[list(SPACES)] = 4, 3
    kind[0x80:0xC0], kind[0xC0:] = 7, 0
    return kind


BYTE_CLASSES = _byte_classes()
N_CLASSES = 7
_IN_WORDS = np.isin(np.arange(256), [*SPACES, *range(0x80, 0xC0)], invert=True)


def repeated_words(words: Sequence[bytes], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found at least twice."""
    runs = list(zip(*[words[i:] for i in range(window)], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    counts, total, reach = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            total += i + window - max(reach, i)
            reach = i + window
    return total


def _measure(common: Mapping[str, Sequence[str]]):
    vocabulary = [[w.encode() for w in common[lang]] for lang in sorted(common)]

    def compute(texts):
        out = []
        for text in texts:
            text = text or b""
            words = text.split()
            by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            lines = [line for line in text.split(b"\n") if line.strip()]
            seen = Counter(text.lower().split())
            out.append((
                len(words), int(by_byte[_IN_WORDS].sum()), int(by_byte[list(SYMBOLS)].sum()),
                len(lines) - len(set(lines)), repeated_words(words),
                np.bincount(BYTE_CLASSES, weights=by_byte, minlength=N_CLASSES + 1)[:N_CLASSES],
                [[float(seen[w]) for w in ws] + [float(len(words) - sum(seen[w] for w in ws))] for ws in vocabulary]))
        return zip(*out, strict=True)

    return compute


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of weights of one length."""
    def share(a):
        total = F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
        return F.transform(a, lambda x: x / F.greatest(total, F.lit(1e-9)))

    def part(x, m):
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    terms = F.zip_with(share(p), share(q), lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", common: Mapping[str, Sequence[str]] = COMMON_WORDS,
                  max_char_distance: float = 0.17, max_word_distance: float = 0.95) -> DataFrame:
    """Judge every document by counts and by its distance from usual text.

    Words are runs of characters other than ASCII white space.  A document
    fails the base rules with fewer than 50 words or with more than half of
    its words in repeated three-word runs.  The others are held against one
    reference per language of ``common``, taken from all documents of that
    language that pass the base rules: the median share of each character
    class, and the language's common words among all words.  A document is
    kept if some language is within both Jensen-Shannon distances.  That of
    the words is limited to ``max_word_distance`` times the distance of a text
    without any common word, and counts for texts of ``MIN_WORDS_FOR_COMMON``
    words or more.

    Null and empty texts count as no words, and fail.  Repeated rows are
    judged alike, each on its own.  If no document has a known language,
    there is no reference, and the base rules alone decide.  Only the id,
    text and language columns are read, whatever else ``docs`` has.

    Returns ``id_col``, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, char_distance, word_distance (those of the
    nearest language) and kept.
    """
    languages = sorted(common)
    tagged = docs.select(F.struct(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang")).alias("_key"),
                         F.col(text_col).alias("_text"))
    counts = [("n_words", "bigint", pa.int64()), ("word_chars", "bigint", pa.int64()),
              ("n_symbols", "bigint", pa.int64()), ("n_dup_lines", "bigint", pa.int64()),
              ("n_repeat_words", "bigint", pa.int64()), ("_chars", "array<double>", pa.list_(pa.float64())),
              ("_common", "array<array<double>>", pa.list_(pa.list_(pa.float64())))]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(map_texts(tagged, "_key", "_text", _measure(common), counts)
                      .withColumn("base_failed", failed), "quality_rules")

    # One row per language of ``common`` at most comes to the driver.
    sums = (measured.filter(~F.col("base_failed") & F.col("_key.lang").isin(languages))
            .withColumn("_n", F.aggregate("_chars", F.lit(0.0), lambda s, x: s + x))
            .groupBy(F.col("_key.lang").alias("lang"))
            .agg(F.array(*[F.percentile_approx(F.col("_chars")[i] / F.greatest(F.col("_n"), F.lit(1.0)), 0.5)
                           for i in range(N_CLASSES)]).alias("chars"),
                 *[F.array(*[F.sum(F.col("_common")[k][i]) for i in range(len(common[lang]) + 1)]).alias(f"w{k}")
                   for k, lang in enumerate(languages)]).collect())

    def numbers(values):
        return F.array(*[F.lit(float(v)) for v in values])

    def distances(k, chars, words):
        """How far a document is from one language: first if too far, for any
        reason, then by which of both distances takes up more of its limit."""
        without = js_distance(numbers([0] * (len(words) - 1) + [1]), numbers(words))
        by_chars, by_words = js_distance(F.col("_chars"), numbers(chars)), js_distance(F.col("_common")[k], numbers(words))
        # A reference that has no common words itself says nothing about them.
        char_share, word_share = by_chars / max_char_distance, F.when(without > 0, by_words / (max_word_distance * without)).otherwise(0.0)
        far = (char_share > 1) | ((word_share > 1) & (F.col("n_words") >= MIN_WORDS_FOR_COMMON))
        return F.struct(far.alias("far"), F.greatest(char_share, word_share).alias("worst"), by_chars.alias("char_distance"), by_words.alias("word_distance"))

    near = [distances(languages.index(r["lang"]), r["chars"], r[f"w{languages.index(r['lang'])}"]) for r in sums]
    none = F.struct(F.lit(False).alias("far"), F.lit(None).cast("double").alias("char_distance"),
                    F.lit(None).cast("double").alias("word_distance"))
    return (measured.withColumn("_near", F.array_min(F.array(*near)) if near else none)
            .select(F.col("_key.id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "_near.char_distance", "_near.word_distance",
                    (~F.col("base_failed") & ~F.col("_near.far")).alias("kept")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document."""
    return quality_rules(read_table(spark, folder, "documents"))

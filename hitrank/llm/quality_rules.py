"""Quality rules whose thresholds follow the texts of each language and source.

Counts of words, symbols and repeats are computed for each document with
built-in functions.  Their ratios are summarised for each language and source
in quantile sketches, which merge across tasks, so that one large source is as
cheap as many small ones.  A document is rejected if a ratio lies far outside
the usual range of its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitrank.llm.staging import stage

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Fewest words, and the largest share (in %) of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: For each ratio: how many interquartile ranges beyond the quartiles are still usual, and the
#: narrowest range that counts, so that uniform groups do not reject small differences.  Where
#: lines hardly ever repeat, a text may have 30 % duplicate lines.
RATIOS = {"word_length": (6.0, 0.5), "symbols": (6.0, 0.02), "repeated": (6.0, 0.05), "duplicate_lines": (6.0, 0.05)}


def word_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``.

    Only lines with a word count as lines.

    Windows of three words are compared by 64-bit hash.  Where a text has
    equal ones, the hash's upper bits and the window's position share a
    number, so that one sort brings them together in the order of the text.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumns({
        "_words": F.split(F.btrim(text, F.lit(SPACE_CHARS)), SPACES),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != ""),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
    })
    hashed = split.withColumns({
        "n_words": F.when(F.col("_words")[0] == "", 0).otherwise(F.size("_words")).cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr("""
            CASE WHEN size(_words) > 3 THEN
                transform(slice(_words, 1, size(_words) - 2), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2])) END
        """),
    }).drop("_words", "_lines")
    numbered = hashed.withColumn("_bits", F.length(F.bin("n_words"))).withColumn("_windows", F.expr("""
        CASE WHEN size(array_distinct(_windows)) < size(_windows) THEN
            sort_array(transform(_windows, (h, i) -> shiftleft(shiftright(h, _bits), _bits) | i)) END
    """))
    repeated = numbered.withColumn("_repeated", F.expr("""
        transform(
            filter(sequence(1, size(_windows) - 1), i -> shiftright(_windows[i] ^ _windows[i - 1], _bits) = 0),
            i -> array(_windows[i - 1] & (shiftleft(1L, _bits) - 1), _windows[i] & (shiftleft(1L, _bits) - 1)))
    """)).withColumn("_repeated", F.sort_array(F.array_distinct(F.flatten("_repeated")))).drop("_windows", "_bits")
    covered = F.expr("""
        coalesce(aggregate(_repeated, named_struct('n', 0L, 'end', 0L), (a, p) -> named_struct(
            'n', a.n + p + 3 - greatest(a.end, p), 'end', p + 3)).n, 0L)
    """)
    return repeated.withColumn("n_repeat_words", covered).drop("_repeated")


def _ratios() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "repeated": F.col("n_repeat_words") / words,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def judge(counted: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a stored table with the counts, ``lang`` and ``source``.

    Null languages and sources form groups like any value.  Only documents
    that pass the base rules shape the usual range of their group.
    """
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    group = {"_lang": F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")), "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))}
    rated = counted.withColumns({"base_failed": base_failed, **group, **{f"_{k}": v for k, v in _ratios().items()}})
    sketches = rated.where(~F.col("base_failed")).groupBy("_lang", "_source").agg(
        *(F.kll_sketch_agg_double(f"_{k}").alias(k) for k in RATIOS)
    )
    limits = []
    for k, (times, least) in RATIOS.items():
        low, high = (F.kll_sketch_get_quantile_double(k, F.lit(q)) for q in (0.25, 0.75))
        spread = times * F.greatest(high - low, F.lit(least))
        limits += [(low - spread).alias(f"_{k}_least"), (high + spread).alias(f"_{k}_most")]
    judged = rated.join(stage(sketches.select("_lang", "_source", *limits), "limits"), ["_lang", "_source"], "left")
    usual = ~F.col("base_failed")
    for k in RATIOS:
        usual &= F.coalesce(F.col(f"_{k}").between(F.col(f"_{k}_least"), F.col(f"_{k}_most")), F.lit(True))
    return judged.withColumn("kept", usual).select(*counted.columns, "base_failed", "kept")


def counts_table(docs: DataFrame) -> DataFrame:
    """Every document's counts, stored without its text."""
    return stage(word_counts(docs).drop("text"), "counts")


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns as they are.

    Null and empty texts have no words and fail.  Repeated rows are judged
    alike; an empty table stays empty.
    """
    packed = docs.select(F.struct("*").alias("_document"), "text", "lang", "source")
    return judge(stage(word_counts(packed).drop("text"), "counts", "zstd")).where("kept").select("_document.*")

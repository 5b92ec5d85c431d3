"""Search keywords: split phrases into tokens, segmenting Chinese with a dictionary.

A phrase is NFKC-normalised and lower-cased. Its tokens, left to right, are the
maximal runs of ASCII letters and digits, and the words of each run of Han
characters. A Han run is cut greedily: at each character the longest dictionary
word that starts there, or the single character if none does.

The segmentation is relational. Each distinct Han run is segmented once. Its
candidate substrings (no longer than the longest dictionary word) are joined to
the dictionary, and the longest match per start position feeds a greedy left-to-right
walk written with ``aggregate``. The dictionary join is an ordinary join, so a large
dictionary is shuffled instead of shipped to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import nfkc_lower

RUN_PATTERN = r"([a-z0-9]+|\p{IsHan}+)"
HAN_RUN = r"^\p{IsHan}+$"


def _segment_runs(runs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Greedy longest-match segmentation of distinct Han runs.

    ``runs`` has one column ``run``; returns ``run`` and ``tokens`` (array).
    """
    words = (dictionary.select(nfkc_lower(F.col("word")).alias("word"))
             .where(F.length("word") > 0).distinct())
    max_len = words.agg(F.max(F.length("word"))).first()[0] or 1
    cand = (runs.select("run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("i"))
            .select("run", "i", F.explode(F.sequence(
                F.lit(1), F.least(F.lit(max_len), F.length("run") - F.col("i") + 1))).alias("l"))
            .withColumn("word", F.substring(F.col("run"), F.col("i"), F.col("l"))))
    hits = (cand.join(words, "word", "inner")
            .groupBy("run", "i").agg(F.max("l").alias("l"))
            .groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("i", "l"))).alias("lens")))
    with_lens = runs.join(hits, "run", "left")
    walk = F.expr(
        "aggregate(sequence(1, length(run)),"
        " named_struct('nxt', 1, 'toks', cast(array() as array<string>)),"
        " (acc, i) -> IF(i = acc.nxt,"
        "   named_struct('nxt', i + coalesce(try_element_at(lens, i), 1),"
        "                'toks', array_append(acc.toks,"
        "                   substr(run, i, coalesce(try_element_at(lens, i), 1)))),"
        "   acc),"
        " acc -> acc.toks)")
    return with_lens.select("run", walk.alias("tokens"))


def extract_keywords(phrases: DataFrame, dictionary: DataFrame, text_col: str = "item",
                     keys: tuple = ("kafka_partition", "kafka_offset"),
                     carry: tuple = ("ts",)) -> DataFrame:
    """One row per token occurrence with its 1-based ``position`` in the phrase."""
    norm = phrases.select(*keys, *carry, nfkc_lower(F.col(text_col)).alias("_p"))
    runs = norm.select(*keys, *carry,
                       F.posexplode(F.regexp_extract_all(F.col("_p"), F.lit(RUN_PATTERN), 1))
                       .alias("_ri", "run"))
    han = runs.where(F.col("run").rlike(HAN_RUN)).select("run").distinct()
    seg = _segment_runs(han, dictionary)
    tok = (runs.join(seg, "run", "left")
           .withColumn("_toks", F.coalesce(F.col("tokens"), F.array(F.col("run"))))
           .select(*keys, *carry, "_ri", F.posexplode("_toks").alias("_ti", "keyword")))
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy("_ri", "_ti")
    return tok.select(*keys, F.row_number().over(w).cast("int").alias("position"), *carry, "keyword")


def split_words(phrases: DataFrame, text_col: str = "item") -> DataFrame:
    """Words of a phrase split on the ASCII space, empty pieces dropped, kept as given."""
    return (phrases.select("*", F.explode(F.split(F.col(text_col), " ")).alias("word"))
            .where(F.length("word") > 0))


def search_word_counts(phrases: DataFrame, size: str = "5 seconds",
                       time_col: str = "kafka_ts") -> DataFrame:
    """Occurrences of each space-separated word per arrival-time window."""
    return (split_words(phrases).groupBy(F.window(time_col, size).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("ct"))
            .select(F.col("w.start").alias("stt"), "word", "ct"))

"""Quality rules as a bitmask ledger, in DataFrame functions only.

Every rule is evaluated once per document. The ledger stores the measurements and one failure
bit per rule; a policy is a mask of the rules that reject, so a new policy, or the effect of
leaving a rule out, is a bitwise sum over the ledger and reads no text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martflow.llm.common import SPACE

#: Rule names and the SQL that is true where a document fails; a rule's bit is its place here,
#: so rules are only ever added at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "long_words": "word_chars > 40 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "4 * n_shouted > 3 * n_words",
}

#: Policies by version: the rules whose failure rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": tuple(RULES),
}

#: Words in three-word windows that occur twice or more, of the array ``w``. The windows'
#: hashes are sorted with their places only in texts that have an equal pair.
REPEATED = """
transform(array(transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))),
  g -> if(size(array_distinct(g)) = size(g), 0,
    transform(array(sort_array(transform(g, (h, i) -> struct(h, i)))), s ->
      size(array_distinct(flatten(transform(
        filter(s, (x, i) -> (i > 0 and s[greatest(i - 1, 0)].h = x.h)
          or (i < size(s) - 1 and s[least(i + 1, size(s) - 1)].h = x.h)),
        x -> array(x.i, x.i + 1, x.i + 2))))))[0]))[0]
"""


#: The ledger's measurements, in order.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_shouted")


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


#: All measurements of ``text`` as one struct; its word and line arrays are built once.
MEASURED = f"""
transform(array(struct(
    coalesce(text, '') as t,
    array_remove(split(coalesce(text, ''), '{SPACE}+'), '') as w,
    filter(split(coalesce(text, ''), '\\n'), l -> l rlike '[^ \\t-\\r]') as l)), a -> struct(
  cast(size(a.w) as bigint) as n_words,
  cast(char_length(array_join(a.w, '')) as bigint) as word_chars,
  cast(regexp_count(a.t, '[#*$%&|<>]') as bigint) as n_symbols,
  cast(size(a.l) as bigint) as n_lines,
  cast(size(a.l) - size(array_distinct(a.l)) as bigint) as n_dup_lines,
  cast(if(size(a.w) < 3, 0, transform(array(a.w), w -> {REPEATED})[0]) as bigint)
    as n_repeat_words,
  cast(regexp_count(a.t, '(?<![^ \\t-\\r])\\\\p{{Lu}}{{2,}}(?!\\\\p{{L}})') as bigint)
    as n_shouted))[0]
"""


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct ``measured`` and ``failed``, the bits of the rules it fails.

    A missing text counts as empty and so fails ``few_words``. Every other column is kept;
    ones named ``measured`` or ``failed`` are replaced. Repeated rows are judged alike.
    """
    bits = " + ".join(f"if({sql}, {1 << i}L, 0L)" for i, sql in enumerate(RULES.values()))
    return docs.withColumn("measured", F.expr(MEASURED)).withColumn(
        "failed", F.expr(f"transform(array(measured), m -> {_of('m', bits)})[0]"))


def _of(row: str, sql: str) -> str:
    """Rule SQL with its measurements taken from the struct ``row``."""
    return re.sub(r"\b(n_\w+|word_chars)\b", rf"{row}.\1", sql)


def rejected(policy: str) -> Column:
    """Whether ``failed`` has a bit that the policy rejects."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablations(judged: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The second number is what the policy would keep more if the rule were left out. Reads the
    bits alone; an empty ledger gives zeros.
    """
    rules, bits = POLICIES[policy], F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    sums = judged.agg(*(F.coalesce(F.sum(c.cast("long")), F.lit(0)).alias(f"{n}{r}")
                        for r in rules for n, c in (
                            ("failed_", bits.bitwiseAND(F.lit(mask((r,)))) != 0),
                            ("alone_", bits == mask((r,))))))
    return sums.select(F.explode(F.array(*(F.struct(
        F.lit(r).alias("rule"), F.col(f"failed_{r}").alias("failed"),
        F.col(f"alone_{r}").alias("only_this")) for r in rules))).alias("x")).select("x.*")


def document_quality(spark: SparkSession, sf_dir: str, policy: str = "2") -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    judged = ledger(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    base = rejected("base")
    return judged.select(
        "doc_id", *(F.col(f"measured.{m}").alias(m) for m in MEASURES), "failed",
        base.alias("base_failed"), (~base & ~rejected(policy)).alias("kept"))


def keep_good(docs: DataFrame, policy: str = "2") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    row = docs.select("text", F.struct("*").alias("row"))
    return ledger(row).where(~rejected(policy)).select("row.*")

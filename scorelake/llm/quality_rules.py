"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Every document gets a few measures (symbols, repeated lines, repeated passages, words in capitals). A rule rejects
a document whose rate exceeds a cutoff. Cutoffs are not set by hand: labelled documents decide. For each stratum
(by default a language) and rule, a fixed list of cutoffs is tested with the exact binomial distribution: a cutoff
is certified if as few rejected good documents as were seen would be improbable, were the true rate of false
rejections above the allowed one. The allowed rate is shared among the rules, so their union keeps to it, and the
error probability among all tests (Bonferroni), so that any choice among certified cutoffs is safe. Of these, the one
that separates bad from good documents best is used. A stratum with too few labels certifies nothing and loses no
document to these rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorelake.llm.stages import WORD, let
from scorelake.operators.frames import broadcast_if_small
from scorelake.session import written

#: Words of a window that counts as a repeated passage; a power of two.
WINDOW = 8
#: The rate each rule looks at, as an SQL expression over the measures.
RATES = {
    "capitals": "try_divide(n_upper_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_passages": "try_divide(n_repeat_words, n_words)",
    "symbols": "try_divide(n_symbols, n_words)",
}
CUTOFFS = [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.75, 0.9]


def _repeated_words(windows: Column) -> Column:
    """Words that lie in windows found twice or more, from the hashes of a text's windows in order."""

    def starts(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda w, j: (w.h == F.get(o, j - 1).h) | (w.h == F.get(o, j + 1).h)), lambda w: w.i)))

    def covered(s: Column) -> Column:
        steps = F.transform(s, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long"))
            .otherwise(let(starts(windows), covered)))


def text_measures(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the measures of each whole text; a null text counts as an empty one."""
    body = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: F.length(F.regexp_replace("_text", pattern, "")).cast("long")
    lines = docs.select(
        *keep, body.alias("_text"), F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD)).alias("_lines"),
    )
    hashed = lines.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.regexp_extract_all("_text", F.lit(r"\p{Lu}{2,}[^\x20\x09-\x0D\p{Ll}]*"), F.lit(0))).cast("long").alias("n_upper_words"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_windows"),
    )
    span = 1
    while span < WINDOW:  # hashes of 2, 4 and 8 words, each from two of half the length
        halves, step = F.col("_windows"), span
        hashed = hashed.withColumn("_windows", F.transform(halves, lambda h, i: F.xxhash64(h, F.get(halves, i + step))))
        span *= 2
    whole = F.slice("_windows", 1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)).cast("int"))
    hashed = hashed.withColumn("_windows", whole)
    return hashed.withColumn("n_repeat_words", _repeated_words(F.col("_windows"))).drop("_windows")


def base_failed() -> Column:
    """Too short, or more than 30 in 100 words inside repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _binomial_cdf(k: Column, n: Column, rate: float) -> Column:
    """Probability of at most k successes in n trials, summed term by term in logarithms."""
    odds = F.lit(rate / (1 - rate))
    zero = F.struct((n * F.log(F.lit(1 - rate))).alias("term"), F.lit(0.0).alias("total"))
    step = lambda a, i: F.struct(
        (a.term + F.log((n - i) / (i + 1) * odds)).alias("term"), (a.total + F.exp(a.term)).alias("total"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), zero, step, lambda a: a.total)


def certified_cutoffs(measures: DataFrame, labels: DataFrame, max_false: float = 0.04, error: float = 0.05) -> DataFrame:
    """Per stratum and rule the certified cutoff that separates best: columns stratum, rule, cutoff and its counts.

    ``measures`` has id, stratum and the text measures; ``labels`` has id and good (boolean; repeated ids with
    different labels are left out). Documents that fail the base rule take no part: they go anyway.
    """
    marks = labels.where(F.col("good").isNotNull()).groupBy("id").agg(F.min("good").alias("good"), F.max("good").alias("other"))
    seen = measures.where(~base_failed()).join(marks.where(F.col("good") == F.col("other")).drop("other"), "id")
    levels = F.array(*[F.lit(c) for c in CUTOFFS])
    rates = F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(F.expr(rate), F.lit(0.0)).alias("rate")) for name, rate in RATES.items()])
    per_level = (
        seen.select("stratum", "good", F.explode(rates).alias("r"))
        .groupBy("stratum", F.col("r.rule").alias("rule"), F.size(F.filter(levels, lambda c: F.col("r.rate") > c)).alias("level"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    per_level = written(per_level, "rule-levels")  # a few dozen rows a stratum
    totals = per_level.groupBy("stratum", "rule").agg(F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"))
    strata = F.broadcast(per_level.agg(F.count_distinct("stratum").alias("strata")))
    tested = (
        per_level.where("level > 0")
        .select("stratum", "rule", F.explode(F.sequence(F.lit(1), "level")).alias("level"), "good", "bad")
        .groupBy("stratum", "rule", "level").agg(F.sum("good").alias("good_rejected"), F.sum("bad").alias("bad_rejected"))
        .join(totals, ["stratum", "rule"]).crossJoin(strata)
    )
    allowed = max_false / len(RATES)
    each = F.lit(error / len(RATES) / len(CUTOFFS)) / F.col("strata")
    safe = F.when(F.col("good_rejected") < allowed * F.col("n_good"),
                  _binomial_cdf(F.col("good_rejected"), F.col("n_good"), allowed) <= each).otherwise(False)
    gain = F.col("bad_rejected") / F.col("n_bad") - F.col("good_rejected") / F.col("n_good")
    best = Window.partitionBy("stratum", "rule").orderBy(F.desc("gain"), F.desc("level"))
    return (
        tested.where(safe & (F.col("n_bad") > 0)).withColumn("gain", gain).where("gain > 0")
        .withColumn("place", F.row_number().over(best)).where("place = 1")
        .select("stratum", "rule", F.get(levels, F.col("level") - 1).alias("cutoff"), "good_rejected", "n_good", "bad_rejected", "n_bad")
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                        stratum: str = "lang", good: Column | None = None,
                        max_false: float = 0.04, error: float = 0.05) -> DataFrame:
    """Measures, broken rules and verdict of every document.

    Columns: the id, the measures, ``stratum``, ``base_failed``, ``broken_rules`` (names) and ``kept``. Null and empty
    texts have no words and fail the base rule. A null stratum is a stratum of its own. Repeated rows stay. Other columns
    of ``docs`` are not read. ``good`` says which labels mark a good document (default: ``quality = 1``).
    """
    measures = written(
        text_measures(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                                  F.col(text).alias("text")), ["id", "stratum"]), "text-measures")
    marks = labels.select(F.col(id_col).alias("id"), (F.col("quality") == 1 if good is None else good).alias("good"))
    cutoffs = written(certified_cutoffs(measures, marks, max_false, error), "rule-cutoffs")
    by_stratum = cutoffs.groupBy("stratum").pivot("rule", list(RATES)).agg(F.first("cutoff"))
    by_stratum = by_stratum.select("stratum", *[F.col(r).alias(f"_{r}") for r in RATES])
    broken = F.filter(F.array(*[F.when(F.expr(rate) > F.col(f"_{r}"), F.lit(r)) for r, rate in RATES.items()]), lambda x: x.isNotNull())
    return (
        measures.join(broadcast_if_small(by_stratum), "stratum", "left")
        .withColumn("base_failed", base_failed()).withColumn("broken_rules", broken)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "broken_rules", "n_lines", "n_upper_words", "stratum")
    )

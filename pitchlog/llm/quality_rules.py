"""Quality rules: a learned decision list that rejects junk documents.

Text statistics are measured once per document with built-in functions. From
labelled documents, sequential covering learns rules that recognise low
quality: a rule grows one threshold condition at a time, is pruned on labelled
rows held back from growing, and the rows it covers are set aside before the
next rule is learned. Every step reads one small histogram (feature x bin)
that Spark aggregates over all labelled rows. The list is applied as one
ordered conditional expression, so scoring needs no join and no Python.

Defined results: a null or blank text has no words and fails the base checks;
documents without a label take no part in learning; with no usable labels the
list is empty and only the base checks reject. Repeated rows are judged alike.
Other columns of the input pass through untouched.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.llm.near_duplicates import small
from pitchlog.llm.words import bind, words_of
from pitchlog.session import new_run_dir

STATS = "_text_stats"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
FEATURES = (
    "word_length",
    "symbols_per_word",
    "upper_share",
    "marks_per_word",
    "dup_line_share",
    "repeat_share",
    "n_words",
)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, row: Column) -> Column:
        value = row[self.feature]
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _repeated_words(words: Column) -> Column:
    """Words lying in a window of five words that occurs at least twice."""

    def covered(s: Column) -> Column:
        # A long holds as much of the hash as leaves room for the position, so plain longs are sorted.
        windows, unit = s["windows"], s["unit"]
        keyed = F.sort_array(F.transform(windows, lambda h, i: h - F.pmod(h, unit) + i))

        def repeated(k: Column) -> Column:
            key = lambda x: x - F.pmod(x, unit)
            twin = lambda x, j: F.coalesce(key(F.get(k, j)) == key(x), F.lit(False))
            found = F.filter(k, lambda x, j: twin(x, j + 1) | twin(x, j - 1))
            return F.sort_array(F.transform(found, lambda x: F.pmod(x, unit)))

        def spans(starts: Column) -> Column:
            gap = lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW)))
            return F.aggregate(F.transform(starts, gap), F.lit(0).cast("long"), lambda total, g: total + g)

        return bind(bind(keyed, repeated), spans)

    def count(windows: Column) -> Column:
        unit = F.pow(F.lit(2), F.length(F.bin(F.size(windows)))).cast("long")
        keyed = bind(F.struct(windows.alias("windows"), unit.alias("unit")), covered)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(keyed)

    window = lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)])
    whole = F.slice(F.transform(words, window), F.lit(1), F.size(words) - (WINDOW - 1))
    return F.when(F.size(words) > WINDOW, bind(whole, count)).otherwise(F.lit(0).cast("long"))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with one added struct of text statistics, named ``_text_stats``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda pattern: F.length(body) - F.length(F.regexp_replace(body, pattern, ""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    raw = F.struct(
        bind(words_of(body), counts).alias("w"),
        bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"),
        without(r"[#*$%&|<>]").alias("n_symbols"),
        without(r"\p{Lu}").alias("n_upper"),
        without(r"[!?;:=~^_\\/]").alias("n_marks"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    def statistics(s: Column) -> Column:
        w, repeated_lines = s["w"], s["l"]["n"] - s["l"]["distinct"]
        return F.struct(
            w["n_words"].alias("n_words"),
            w["word_chars"].alias("word_chars"),
            s["n_symbols"].cast("long").alias("n_symbols"),
            repeated_lines.cast("long").alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            share(w["word_chars"], w["n_words"]).alias("word_length"),
            share(s["n_symbols"], w["n_words"]).alias("symbols_per_word"),
            share(s["n_upper"], w["word_chars"]).alias("upper_share"),
            share(s["n_marks"], w["n_words"]).alias("marks_per_word"),
            share(repeated_lines, s["l"]["n"]).alias("dup_line_share"),
            share(w["n_repeat_words"], w["n_words"]).alias("repeat_share"),
        )

    return documents.withColumn(STATS, bind(raw, statistics))


def base_failed(row: Column) -> Column:
    """Too few words, or too many of them inside repeated five-word windows."""
    return (row["n_words"] < MIN_WORDS) | (100 * row["n_repeat_words"] > MAX_REPEAT_PERCENT * row["n_words"])


def _covers(rule: Rule, row: Column) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column(row)
    return out


def rejects(rules: list[Rule], row: Column) -> Column:
    """The decision list as one ordered conditional: true where some rule recognises low quality."""
    if not rules:
        return F.lit(False)
    chain = F.when(_covers(rules[0], row), F.lit(True))
    for rule in rules[1:]:
        chain = chain.when(_covers(rule, row), F.lit(True))
    return chain.otherwise(F.lit(False))


def _cut_points(rows: DataFrame, bins: int) -> dict[str, list[float]]:
    """Up to ``bins`` distinct quantiles of each feature, over the labelled rows of either class."""
    at = [(k + 0.5) / bins for k in range(bins)]
    classes = rows.groupBy("bad").agg(
        *[F.percentile_approx(F.col("x")[f].cast("double"), at, 10_000).alias(f) for f in FEATURES]
    )
    found = classes.collect()
    return {f: sorted({v for r in found for v in (r[f] or [])}) for f in FEATURES}


def _histogram(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[tuple[str, int], tuple[int, int]]:
    """(bad, good) counts for each feature and bin; the number of cut points below a value is its bin."""

    def cell(feature: str) -> Column:
        below = F.filter(F.lit(cuts[feature]), lambda point: F.col("x")[feature] > point)
        return F.struct(F.lit(feature).alias("feature"), F.size(below).alias("bin"))

    cells = [cell(f) for f in FEATURES if cuts[f]]
    if not cells:
        return {}
    counted = (
        rows.select("bad", F.explode(F.array(*cells)).alias("cell"))
        .groupBy("cell")
        .agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    )
    return {(r["cell"]["feature"], r["cell"]["bin"]): (r["bad"], r["n"] - r["bad"]) for r in counted.collect()}


def _best_condition(cells: dict, cuts: dict[str, list[float]]) -> tuple[Condition | None, int, int]:
    """The threshold with the greatest information gain for the bad class, and the counts that stay covered."""
    best, best_gain, kept = None, 1e-9, (0, 0)
    for feature, points in cuts.items():
        column = [cells.get((feature, b), (0, 0)) for b in range(len(points) + 1)]
        bad, good = sum(c[0] for c in column), sum(c[1] for c in column)
        if not bad:
            continue
        before = math.log2(bad / (bad + good))
        low_bad = low_good = 0
        for b, threshold in enumerate(points):
            low_bad, low_good = low_bad + column[b][0], low_good + column[b][1]
            for above, p, n in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                gain = p * (math.log2(p / (p + n)) - before) if p else 0.0
                if gain > best_gain:
                    best, best_gain, kept = Condition(feature, above, threshold), gain, (p, n)
    return best, *kept


def learn(
    measured: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    max_rules: int = 10,
    max_conditions: int = 4,
    bins: int = 32,
    min_precision: float = 0.9,
    min_covered: int = 3,
) -> list[Rule]:
    """Rules that recognise documents labelled quality 0 among those that pass the base checks.

    One labelled document in four is held back for pruning. A rule is kept if
    at least ``min_precision`` of the held-back rows it covers are bad; learning
    ends at the first rule that is not, or after ``max_rules``.
    """
    marked = labels.where(F.col("quality").isNotNull()).groupBy(F.col(id_column).alias("id"))
    marked = marked.agg((F.min("quality") == 0).cast("int").alias("bad"))
    rows = (
        measured.select(F.col(id_column).alias("id"), F.col(STATS).alias("x"))
        .where(~base_failed(F.col("x")))
        .join(marked, "id")
        .withColumn("held", F.pmod(F.xxhash64("id"), F.lit(4)) == 0)
    )
    path = new_run_dir(measured.sparkSession, "quality-labelled")
    rows.write.parquet(path)
    rows = measured.sparkSession.read.parquet(path)
    cuts = _cut_points(rows, bins)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(~rejects(rules, F.col("x")))
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            cells = _histogram(left.where(~F.col("held") & _covers(tuple(rule), F.col("x"))), cuts)
            condition, bad, good = _best_condition(cells, cuts)
            if condition is None:
                break
            rule.append(condition)
            if not good:
                break
        if not rule:
            break
        tried = [tuple(rule[: k + 1]) for k in range(len(rule))]
        counts = left.where("held").agg(
            *[F.count_if(_covers(t, F.col("x")) & (F.col("bad") == b)) for t in tried for b in (1, 0)]
        ).head()
        pairs = [(counts[2 * k], counts[2 * k + 1]) for k in range(len(tried))]
        value = lambda k: ((pairs[k][0] - pairs[k][1]) / max(1, sum(pairs[k])), pairs[k][0], -k)
        k = max(range(len(tried)), key=value)
        bad, good = pairs[k]
        if bad < min_covered or bad < min_precision * (bad + good):
            break
        rules.append(tried[k])
    return rules


def judge(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Measured documents with ``base_failed`` and ``kept`` added to the statistics struct."""
    row = F.col(STATS)
    failed = base_failed(row)
    return measured.withColumn(
        STATS, row.withField("base_failed", failed).withField("kept", ~failed & ~rejects(rules, row))
    )


def _measured_once(documents: DataFrame) -> DataFrame:
    """``measure`` behind a generator, so that filters on the statistics do not compute them again."""
    return measure(documents).withColumn(STATS, F.explode(F.array(STATS)))


def filter_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base checks and the learned rules, with their own columns, whatever their names.

    Labelled documents are measured first, to learn from; then all documents are
    measured and filtered as they are read. Texts are neither shuffled nor written.
    """
    labelled = small(labels.where("quality IS NOT NULL").select("doc_id").distinct(), 16)
    rules = learn(_measured_once(documents.select("doc_id", "text").join(labelled, "doc_id", "left_semi")), labels)
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), "text")
    return judge(_measured_once(whole), rules).where(F.col(STATS)["kept"]).select("document.*")


def quality_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and the verdict of base checks and learned rules for every document."""
    path = new_run_dir(spark, "quality-stats")
    measure(spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", STATS).write.parquet(path)
    measured = spark.read.parquet(path)
    rules = learn(measured, spark.read.parquet(f"{tables}/labels.parquet"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(measured, rules).select("doc_id", *[F.col(STATS)[n].alias(n) for n in names])

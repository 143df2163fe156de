"""Keep documents that look like the rest of their language and source.

Simple rules reject texts that are too short or repeat themselves.  The others are
judged by a vector of text statistics.  For each language and source, the minimum
covariance determinant finds the centre and spread of the ordinary documents: it
repeatedly refits both to the three quarters of documents nearest to the last fit.  A
document far from that centre (by Mahalanobis distance) is rejected.

Everything here is DataFrame functions; estimates are small grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import documents, saved
from pitchside.llm.words import SPACES, WORD

#: Statistics of a text that the distance looks at, and the least spread each is given.
STATISTICS = {"word_length": 0.08, "symbols": 0.05, "capitals": 0.05, "repeats": 0.08}
#: Share of a group's documents that fit its centre, and the refits.
CORE_SHARE, REFITS = 0.75, 4
#: Squared distance, in units where an ordinary document's median is that of four normal variables, beyond which a document goes.
FARTHEST = 60.0
MEDIAN = 3.357


def text_counts(text: Column) -> dict[str, Column]:
    """Word arrays and simple counts of a text (null: no words)."""
    clean = F.coalesce(text, F.lit(""))
    without = lambda chars: F.length(F.translate(clean, chars, ""))
    lines = F.filter(F.split(clean, "\n"), lambda x: x.rlike(WORD))
    return {
        "words": F.array_remove(F.split(clean, SPACES), ""),
        "word_chars": without(" \t\n\x0b\x0c\r").cast("long"),
        "n_symbols": (F.length(clean) - without("#*$%&|<>")).cast("long"),
        "n_capitals": (F.length(clean) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def with_repeated_words(df: DataFrame, words: str, name: str, window: int = 5) -> DataFrame:
    """Add the number of words inside windows that occur more than once in the text."""
    of = lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(window)))
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(F.array().cast("array<int>"))
    df = df.withColumn("_hashes", F.transform(starts, of))
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), placed))
    same = lambda x, i: F.coalesce(F.get(F.col("_placed"), i)["h"] == x["h"], F.lit(False))
    df = df.withColumn("_repeated", F.sort_array(F.transform(F.filter("_placed", lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x["i"])))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).alias("last"))
    covered = F.aggregate("_repeated", start, lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return df.withColumn(name, F.coalesce(covered, F.lit(0)).cast("long")).drop("_hashes", "_placed", "_repeated")


def _spread(size: int) -> dict[str, Column]:
    """Lower triangular root of the covariance held in columns ``c_i_j``."""
    root: dict[tuple[int, int], Column] = {}
    for i in range(size):
        for j in range(i + 1):
            left = F.col(f"c_{i}_{j}") - sum((root[i, k] * root[j, k] for k in range(j)), F.lit(0.0))
            root[i, j] = F.sqrt(F.greatest(left, F.lit(1e-9))) if i == j else left / root[j, j]
    return {f"l_{i}_{j}": value for (i, j), value in root.items()}


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``x_i`` from centre ``m_i`` by the root ``l_i_j``."""
    solved: list[Column] = []
    for i in range(size):
        solved.append((F.col(f"x_{i}") - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{j}") * solved[j] for j in range(i)), F.lit(0.0))) / F.col(f"l_{i}_{i}"))
    return sum((s * s for s in solved), F.lit(0.0))


def robust_centres(points: DataFrame, floors: list[float]) -> DataFrame:
    """Centre, spread and scale of each ``group`` by minimum covariance determinant.

    ``points`` has ``group`` and ``x_0``, ``x_1``, ... (no nulls).  Starts from medians and
    ends with ``unit``, the squared distance that counts as one.
    """
    size = len(floors)
    median = lambda x, p=0.5: F.percentile_approx(x, p, 10_000)
    middle = saved(points.groupBy("group").agg(*(median(f"x_{i}").alias(f"m_{i}") for i in range(size))), "medians")
    off = points.join(middle, "group").groupBy("group").agg(*(F.first(f"m_{i}").alias(f"m_{i}") for i in range(size)), *(
        (1.4826 * median(F.abs(F.col(f"x_{i}") - F.col(f"m_{i}"))) + floors[i]).alias(f"s_{i}") for i in range(size)))
    fit = saved(off.select("group", *(f"m_{i}" for i in range(size)), *(
        (F.col(f"s_{i}") if i == j else F.lit(0.0)).alias(f"l_{i}_{j}") for i in range(size) for j in range(i + 1))), "centres")
    for _ in range(REFITS):
        placed = points.join(fit, "group").select("group", *(f"x_{i}" for i in range(size)), _distance(size).alias("d"))
        nearest = saved(placed.groupBy("group").agg(median("d", CORE_SHARE).alias("most")), "core-limits")
        core = placed.join(nearest, "group").where("d <= most")
        moments = core.groupBy("group").agg(*(F.avg(f"x_{i}").alias(f"m_{i}") for i in range(size)), *(
            (F.covar_pop(f"x_{i}", f"x_{j}") + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i in range(size) for j in range(i + 1)))
        fit = saved(moments.select("group", *(f"m_{i}" for i in range(size)), *(v.alias(k) for k, v in _spread(size).items())), "centres")
    unit = points.join(fit, "group").groupBy("group").agg(F.greatest(median(_distance(size)) / MEDIAN, F.lit(1.0)).alias("unit"))
    return fit.join(unit, "group")


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    Texts with fewer than ten words, or with over a fifth of their words in repeated
    five-word windows, fail the simple rules and take no part in the estimates (their
    distance is null).  So do null and empty texts.  A null language or source is a group
    like any other.  Repeated rows and null ids are judged row by row; other columns are
    ignored.  No rows give no rows.
    """
    counts = text_counts(F.col("text"))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).cast("string").alias("text"))
    rows = with_repeated_words(rows.withColumns(counts).drop("text"), "words", "n_repeat_words").withColumn("n_words", F.size("words").cast("long")).drop("words")
    share = lambda x: F.col(x) / F.col("n_words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    values = [F.log(share("word_chars")), F.log1p(5 * share("n_symbols")), F.log1p(2 * share("n_capitals")), F.sqrt(share("n_repeat_words"))]
    stats = saved(rows.withColumn("base_failed", failed).select(
        "*", *(F.when(~F.col("base_failed"), v).alias(f"x_{i}") for i, v in enumerate(values))), "text-statistics")
    stats = stats.withColumn("group", F.to_json(F.struct("lang", "source")))
    centres = saved(robust_centres(stats.where("not base_failed").select("group", *(f"x_{i}" for i in range(len(values)))), list(STATISTICS.values())), "fits")
    distance = F.when(~F.col("base_failed"), _distance(len(values)) / F.col("unit"))
    return stats.join(centres, "group", "left").withColumn("distance", distance).select(
        F.col("id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= FARTHEST)).alias("kept"), "distance")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return judge_documents(documents(spark, tables_dir))

"""Personal data and secrets in texts: strict patterns, and looser candidates judged by boosted trees.

Strict patterns with checks (address shape, number ranges, check digits) give
spans that are always reported. Looser patterns propose further candidates,
which may overlap. What is known for sure labels them for training: a candidate
that meets a strict span, or follows a word such as "token", counts as personal.
The trees see neither fact, only the candidate's format and its surroundings,
and so recognise the same formats elsewhere. Candidates count from the lowest
score at which held-out ones are right often enough, for each pattern.

Everything runs as built-in Spark functions. Groups in the patterns are
possessive, which Java matches in a loop; others would overflow its stack on
long runs of digits.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.session import stored

LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "address": r"(?<![^\s@])[^\s@]++@[^\s@]++",
    "number": r"(?<![0-9A-Za-z])[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+",
}
KINDS = [*STRICT, *LOOSE]
NEEDED = {"email": "@", "address": "@", "phone": "+"}  # texts without it can't match
SECRET_WORD = r"(?i)(?:token|secret|password|passwd|key)[^A-Za-z0-9]{0,6}\z"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FEATURES = ["kind_number", "chars", "digits", "capitals", "marks", "hexadecimal", "quoted", "after_letter"]


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """The pattern's matches in order, each with the length and end of the text since the match before."""
    pieces = F.transform(F.split(text, pattern, -1), lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(24)).alias("before")))
    pairs = F.arrays_zip(pieces.alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    found = F.transform(F.filter(pairs, lambda m: m["hit"].isNotNull()), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["piece"]["gap"].alias("gap"), m["piece"]["before"].alias("before"), m["hit"].alias("hit")))
    return F.when(text.contains(NEEDED[kind]), found).otherwise(F.array().cast(
        "array<struct<kind:string,gap:int,before:string,hit:string>>")) if kind in NEEDED else found


def _check_digit_fits(digits: Column) -> Column:
    """The Luhn rule: from the right, every second digit counts double, less 9 where that has two digits."""
    def value(place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_strict() -> Column:
    digits = F.regexp_replace("hit", "[^0-9]", "")
    n = F.length(digits)
    return (F.when(F.col("kind") == "email", True)
            .when(F.col("kind") == "ip", F.col("hit").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z"))
            .when(F.col("kind") == "phone", n.between(9, 15))
            .when((F.col("kind") == "card") & n.between(13, 19), _check_digit_fits(digits))
            .otherwise(False))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Every strict span and loose candidate of each whole text, and one row without a kind that stands for the text.

    ``row`` tells the rows of ``docs`` apart. ``start`` and ``end`` count code
    points, ``end`` is exclusive. Spans that overlap share a ``cluster``;
    ``known`` says whether it has a strict span.
    """
    text = F.coalesce("text", F.lit(""))
    itself = F.array(F.lit(None).cast("struct<kind:string,gap:int,before:string,hit:string>"))
    matches = F.flatten(F.array(itself, *[_matches(text, k, p) for k, p in (STRICT | LOOSE).items()]))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    found = (texts.select("row", "doc_id", F.posexplode(matches).alias("place", "m"))
             .select("row", "doc_id", "place", "m.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    placed = (found.withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(so_far))
              .withColumn("start", F.col("end") - F.length("hit")).withColumn("strict", _is_strict())
              .where(F.col("strict") | ~F.coalesce(F.col("kind").isin(*STRICT), F.lit(False))))
    in_text = Window.partitionBy("row").orderBy("start", "end", "kind")
    apart = F.coalesce(F.col("start") >= F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    clusters = placed.withColumn("apart", apart.cast("int")).withColumn("cluster", F.sum("apart").over(in_text))
    return clusters.withColumn("known", F.max("strict").over(Window.partitionBy("row", "cluster"))).drop("place", "gap", "apart")


def _with_features(spans: DataFrame) -> DataFrame:
    count = lambda pattern: F.length(F.regexp_replace("hit", pattern, "")).cast("double")
    numbered = F.create_map(*[F.lit(x) for n, k in enumerate(KINDS) for x in (k, float(n))])
    featured = spans.withColumns({
        "kind_number": numbered[F.col("kind")], "chars": F.length("hit").cast("double"), "digits": count("[^0-9]"), "capitals": count("[^A-Z]"),
        "marks": count("[A-Za-z0-9]"), "hexadecimal": F.col("hit").rlike(r"^[0-9a-f]+\z").cast("double"),
        "quoted": F.col("before").rlike("[\"'`]\\z").cast("double"), "after_letter": F.col("before").rlike(r"[A-Za-z] ?\z").cast("double"),
    })
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured)


def _score(model: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    return model.transform(spans).withColumn("score", vector_to_array("probability")[1])


def train_candidates(spans: DataFrame, precision: float = 0.95, least: int = 20) -> tuple[GBTClassificationModel | None, dict[str, float]]:
    """Boosted trees and a threshold for each loose pattern, from all candidates.

    A fourth of them is held out. A pattern's threshold is the lowest score from
    which on a share of ``precision`` of its held-out candidates, and ``least``
    of them, are personal; a pattern without one selects nothing. Without
    candidates of both classes there is no model.
    """
    personal = F.col("known") | (F.col("kind") == "secret") & F.col("before").rlike(SECRET_WORD)
    loose = (spans.where(F.col("kind").isin(*LOOSE)).withColumn("label", personal.cast("double"))
             .withColumn("draw", F.xxhash64("row", "kind", "start")))
    candidates = stored(loose, "candidates")
    held_out = F.pmod("draw", F.lit(4)) == 0
    learnt = _with_features(candidates.where(~held_out))
    if learnt.select("label").distinct().count() < 2:
        return None, {}
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(learnt)
    down = Window.partitionBy("kind").orderBy(F.desc("score"))
    levels = (_score(model, _with_features(candidates.where(held_out))).groupBy("kind", "score")
              .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all"))
              .withColumns({"right": F.sum("right").over(down), "all": F.sum("all").over(down)}))
    good = levels.where((F.col("right") >= precision * F.col("all")) & (F.col("right") >= least))
    return model, {r["kind"]: r["score"] for r in good.groupBy("kind").agg(F.min("score").alias("score")).collect()}


def personal_data(docs: DataFrame) -> DataFrame:
    """row, doc_id, kind, start, end, strict and score of every span found, and one row without a kind for each text.

    All strict spans are reported. Of loose candidates that overlap each other
    the best-scoring one is, unless they meet a strict span. Null texts count as
    empty. Rows that repeat an id stay apart by ``row``. An empty table gives no
    rows.
    """
    spans = stored(candidate_spans(docs), "spans")
    model, thresholds = train_candidates(spans)
    columns = ["row", "doc_id", "kind", "start", "end", "strict", "score"]
    kept = spans.where(F.col("strict") | F.col("kind").isNull()).withColumn("score", F.when(F.col("strict"), 1.0)).select(*columns)
    if not thresholds:
        return kept
    needed = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])[F.col("kind")]
    open_ = spans.where(F.col("kind").isin(*thresholds) & ~F.col("known"))
    best = Window.partitionBy("row", "cluster").orderBy(F.desc("score"), "start", F.desc("end"), "kind")
    chosen = _score(model, _with_features(open_)).where(F.col("score") >= needed).withColumn("n", F.row_number().over(best)).where("n = 1")
    return kept.unionByName(chosen.select(*columns))


def span_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many strict spans of each kind it has, a hash of them, and all spans as text.

    Spans are written kind:start:end, by kind and then start, joined by commas.
    """
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    entry = F.when(F.col("kind").isNotNull(), F.struct(order.alias("order"), "start", "end", "kind", "strict"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.count_if((F.col("kind") == kind) & F.col("strict")).alias(f"n_{kind}")
    return (personal_data(docs).groupBy("row", "doc_id").agg(*[count(k) for k in STRICT], F.array_sort(F.collect_list(entry)).alias("all"))
            .select("doc_id", *[f"n_{k}" for k in STRICT], F.sha2(listed(F.filter("all", lambda s: s["strict"])), 256).alias("base_sha256"),
                    listed(F.col("all")).alias("spans")))

"""Finding personal data: patterns propose spans, boosted trees choose among them.

Strict patterns find e-mail and IP addresses, card and phone numbers that pass their checks; these always count. Wider patterns
also propose numbers and addresses in other notations, which may overlap the strict ones. Gradient-boosted trees
judge those proposals by format and context. Card numbers and IP addresses in longer runs of digits or with other separators are
proposed from every group of digits on; they must pass the strict kinds' checks, and look like what passed them. No labels are needed: strict candidates that pass or fail their checks
are the examples, and the checks themselves (checksum, value range) are no features. Per kind, the lowest
score at which held-out examples are right often enough becomes the threshold.

Everything runs on DataFrame functions and Spark ML; no text passes through Python.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

KINDS = ["email", "ip", "card", "phone"]
# Possessive quantifiers and the look-behinds keep matching linear in the text's length; they match the same spans as
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+      ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([\x20-]?[0-9])+                                   phone \+[0-9][\x20().0-9-]+[0-9]
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "email": r"[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+])[0-9(][ ().0-9-]{6,24}[0-9]",
}
# What may start at a group of digits, looked for at each of them, so that proposals may overlap: up to 19 digits, or four numbers.
BREAK = r"[ ._/\x{A0}\x{2010}-\x{2015}-]{0,3}+"
DOT = r" ?(?:\.|\[\.\]|\(\.\)|\(dot\)|\[dot\]) ?"
FROM_GROUP = {
    "card": rf"(?<![0-9])(?=([0-9](?:{BREAK}[0-9]){{11,18}}+(?s:.{{0,24}})))[0-9]",
    "ip": rf"(?<![0-9])(?=([0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}}(?![0-9])(?s:.{{0,24}})))[0-9]",
}
CONTEXT = 24
HINTS = {"hint_contact": "(?i)phone|tel|call|fax|mobile|mail|contact|write to", "hint_money": "(?i)card|visa|pay|account",
         "hint_net": "(?i)server|address|host|ip "}
PRECISION = 0.98
ROW = ["_id", "_hash"]


def proposals(docs: DataFrame, patterns: dict[str, str], strict: bool) -> DataFrame:
    """All matches, leftmost first and without overlap per pattern: row key, kind, start, end, match and context.

    Splitting a text at its matches gives the gaps between them, whose running lengths are the positions.
    """
    text = F.col("_text")
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), F.split(text, pattern, -1).alias("gaps"),
                               F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))
                      for kind, pattern in patterns.items()])
    each = (docs.select(*ROW, F.explode(found).alias("of")).filter(F.size("of.matches") > 0)
            .select(*ROW, "of.kind", "of.gaps", F.posexplode("of.matches").alias("n", "match"))
            .select(*ROW, "kind", "n", "match", F.length(F.col("gaps")[F.col("n")]).alias("_gap"),
                    F.right(F.col("gaps")[F.col("n")], F.lit(CONTEXT)).alias("left"),
                    F.left(F.col("gaps")[F.col("n") + 1], F.lit(CONTEXT)).alias("right"))
            .dropDuplicates([*ROW, "kind", "n"]))
    so_far = Window.partitionBy(*ROW, "kind").orderBy("n")
    return (each.withColumn("end", F.sum(F.col("_gap") + F.length("match")).over(so_far))
            .withColumn("start", F.col("end") - F.length("match")).withColumn("strict", F.lit(strict)).drop("_gap", "n"))


def from_groups(docs: DataFrame) -> DataFrame:
    """Card numbers of 12 to 19 digits and IP addresses that start and end with a group of digits and pass their checks, in the
    columns of ``proposals``."""
    text = F.col("_text")
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), F.split(text, pattern, -1).alias("gaps"),
                               F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("ahead"))
                      for kind, pattern in FROM_GROUP.items()])
    so_far = Window.partitionBy(*ROW, "kind").orderBy("n")
    each = (docs.select(*ROW, F.explode(found).alias("of")).filter(F.size("of.ahead") > 0)
            .select(*ROW, "of.kind", "of.gaps", F.posexplode("of.ahead").alias("n", "ahead"))
            .select(*ROW, "kind", "n", "ahead", F.length(F.col("gaps")[F.col("n")]).alias("_gap"),
                    F.right(F.col("gaps")[F.col("n")], F.lit(CONTEXT)).alias("left"))
            .dropDuplicates([*ROW, "kind", "n"])
            .withColumn("start", F.sum("_gap").over(so_far) + F.col("n")))
    cards = [F.regexp_extract("ahead", rf"^([0-9](?:{BREAK}[0-9]){{{n - 1}}})(?![0-9])", 1) for n in range(12, 20)]
    address = F.regexp_extract("ahead", rf"^([0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}})", 1)
    spans = (each.withColumn("match", F.explode(F.when(F.col("kind") == "card", F.array(*cards)).otherwise(F.array(address))))
             .filter("match != ''"))
    plain = F.when(F.col("kind") == "ip", F.regexp_replace("match", "[^0-9]+", ".")).otherwise(F.col("match"))
    return (spans.filter(passes(F.col("kind"), plain)).select(
        *ROW, "kind", "match", "left", F.substring(F.col("ahead"), F.length("match") + 1, F.lit(CONTEXT)).alias("right"),
        (F.col("start") + F.length("match")).alias("end"), "start", F.lit(False).alias("strict")))


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn checksum."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0


def passes(kind: Column, match: Column) -> Column:
    """The checks of the strict kinds: parts of an IP address up to 255; 12-19 digits and Luhn; 9-15 digits."""
    number = digits(match)
    small_parts = F.forall(F.split(match, r"\."), lambda p: F.regexp_like(
        p, F.lit("^0*+(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")))
    return (F.when(kind == "email", True).when(kind == "ip", small_parts)
            .when(kind == "card", F.length(number).between(12, 19) & luhn(F.left(number, F.lit(19))))
            .otherwise(F.length(number).between(9, 15)))


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context of each proposal, as a vector ``features``."""
    size = F.length("match")
    columns = {
        **{f"is_{kind}": (F.col("kind") == kind).cast("double") for kind in KINDS},
        "size": size, "n_digits": F.length(digits(F.col("match"))),
        "n_marks": F.length(F.regexp_replace("match", "[A-Za-z0-9]", "")),
        "n_groups": F.size(F.split("match", "[^A-Za-z0-9]+")),
        "starts_zero": F.startswith("match", F.lit("0")).cast("double"),
        "word_before": F.regexp_like("left", F.lit("[A-Za-z0-9]$")).cast("double"),
        "word_after": F.regexp_like("right", F.lit("^[A-Za-z0-9]")).cast("double"),
        "digits_near": F.length(digits(F.concat("left", "right"))),
        **{name: F.regexp_like("left", F.lit(pattern)).cast("double") for name, pattern in HINTS.items()},
    }
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        spans.withColumns({k: v.cast("double") for k, v in columns.items()})).drop(*columns)


def choose(strict: DataFrame, wide: DataFrame) -> DataFrame:
    """The wide proposals that the trees accept. ``strict`` has ``valid``.

    Cards and IP addresses have passed their checks and only need a score that valid examples reach too. Without examples to
    judge by, these are accepted, and other kinds are not. All of ``strict`` serves as examples.
    """
    checked = F.col("kind").isin(*FROM_GROUP)
    examples = (with_features(strict).withColumn("label", F.col("valid").cast("double"))
                .withColumn("_at", F.xxhash64("match", "left")).orderBy("_at"))
    examples = stored(examples.select("features", "label", "kind", (F.pmod("_at", F.lit(4)) == 0).alias("test")), "examples")
    training = examples.filter("NOT test")
    if training.agg(F.count_distinct("label")).first()[0] < 2:
        return wide.filter(checked)
    model = GBTClassifier(maxIter=15, maxDepth=4, seed=3).fit(training)
    score = vector_to_array("probability")[1]
    lower = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    # Counted per score first, so that ordering a kind's scores handles few rows.
    limits = (model.transform(examples.filter("test")).groupBy("kind", score.alias("score"))
              .agg(F.count("*").alias("n"), F.sum("label").alias("n_valid"))
              .withColumn("right", F.sum("n_valid").over(lower) / F.sum("n").over(lower))
              .filter(F.when(checked, F.col("n_valid") > 0).otherwise(F.col("right") >= PRECISION))
              .groupBy("kind").agg(F.min("score").alias("least")))
    return (model.transform(with_features(wide)).withColumn("score", score)
            .join(F.broadcast(limits), "kind", "left")
            .filter(F.when(checked, F.col("score") >= F.coalesce("least", F.lit(0.0)))
                    .otherwise(F.col("least").isNotNull() & (F.col("score") >= F.greatest("least", F.lit(0.5))))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, the number of strict spans per kind, and ``base`` and ``spans``: arrays of
    (start, kind, end) in code points, sorted, the latter with the spans that the trees add.

    Null and empty texts have none. Rows that repeat id and text have the same spans.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    strict = stored(proposals(rows, STRICT, True).withColumn("valid", passes(F.col("kind"), F.col("match"))), "strict")
    wide = stored(proposals(rows, WIDE, False).unionByName(from_groups(rows)), "wide")
    taken = strict.filter("valid").select(*ROW, "start", "end")
    added = choose(strict, wide)
    overlap = [added[c].eqNullSafe(taken[c]) for c in ROW] + [added["start"] < taken["end"], taken["start"] < added["end"]]
    added = added.join(taken, overlap, "left_anti")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    columns = [*ROW, "strict", F.struct("start", order.alias("order"), "end", "kind").alias("span")]
    spans = strict.filter("valid").select(*columns).union(added.select(*columns))
    counts = [F.count_if(F.col("strict") & (F.col("span.kind") == kind)).alias(f"n_{kind}") for kind in KINDS]
    found = stored(spans.groupBy(*ROW).agg(
        *counts, F.sort_array(F.collect_list(F.when(F.col("strict"), F.col("span")))).alias("base"),
        F.sort_array(F.collect_list("span")).alias("spans")), "spans")
    keys = rows.select(*ROW)
    return (keys.join(found, keys["_id"].eqNullSafe(found["_id"]) & (keys["_hash"] == found["_hash"]), "left")
            .select(keys["_id"].alias(id_col), *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS],
                    *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("base", "spans")]))


def as_text(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with checks (address parts, card checksums, digit counts) find the plain
cases, and these always count.  Broad patterns then propose further, overlapping spans.
Gradient-boosted trees judge those by their format and by the text around them.  The
trees learn from the marked texts in `example_spans`, which hold forms that the strict
patterns miss, such as phone numbers without a country code.  Only scores from a
threshold up are added, set where proposals reached PRECISION on examples kept out of
learning.

Positions count characters from 0, ends exclusive.  A null text has no spans.  All of it
runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.example_spans import example_rows
from sitelens.llm.store import stored
from sitelens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats and starts at the edge of a run keep the search linear; \\G lets a match follow another one directly.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BROAD = {
    "email": r"(?<!\S)[^\s@]++@[^\s@]++",
    "ip": r"(?<![0-9])[0-9]++(?:[.:,][0-9]++){3,}+",
    "card": r"[0-9](?:[\x20./-]?[0-9]){11,}+",
    "phone": r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
}
FEATURES = (
    "kind", "length", "digits", "letters", "separators", "dots", "groups", "plus", "brackets",
    "joined_before", "joined_after", "quoted", "assigned", "named_contact", "named_payment", "named_machine",
)
CONTEXT = 24
PRECISION = 0.98
_BLOCK = 256


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` worked out only once per row."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str) -> Column:
    """Every match as (start, end, value, before, after), from the matches and the pieces between them."""
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    every = F.arrays_zip(gaps.alias("gap"), values.alias("value"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("rest"))

    def total(sizes: Column, first: Column, count: Column) -> Column:
        return F.aggregate(F.slice(sizes, first, count), F.lit(0), lambda done, x: done + x)

    def blocks(sizes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _BLOCK).cast("int")), lambda i: total(sizes, i * _BLOCK + 1, F.lit(_BLOCK)))

    def spans(each: Column, sizes: Column, before: Column) -> Column:
        def span(x: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            end = F.get(before, block) + total(sizes, block * _BLOCK + 1, i - block * _BLOCK + 1)
            return F.struct(
                (end - F.char_length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value"),
                F.right(x["gap"], F.lit(CONTEXT)).alias("before"), F.left(x["rest"], F.lit(1)).alias("after"),
            )

        return F.filter(F.transform(each, span), lambda x: x["value"].isNotNull())

    # An end is the sum of all sizes before.  Adding them up in blocks keeps the work in line with a text full of numbers.
    found = _given(every, lambda each: _given(
        F.transform(each, lambda x: F.char_length(x["gap"]) + F.coalesce(F.char_length(x["value"]), F.lit(0))),
        lambda sizes: _given(blocks(sizes), lambda sums: _given(
            F.transform(sums, lambda _, i: total(sums, F.lit(1), i)), lambda before: spans(each, sizes, before)
        )),
    ))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string,after:string>>)")
    return F.when(text.rlike("[0-9@]"), found).otherwise(none)


def _checksum_holds(digits: Column) -> Column:
    padded = F.lpad(digits, 20, "0")
    single = [F.substring(padded, i, 1).cast("int") for i in range(2, 21, 2)]
    doubled = [F.substring(F.translate(padded, "0123456789", "0246813579"), i, 1).cast("int") for i in range(1, 20, 2)]
    return reduce(Column.__add__, single + doubled) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.char_length(digits).between(16, 19) & _checksum_holds(digits)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, patterns: dict[str, str]) -> Column:
    number = F.lit(KINDS.index(kind))
    return F.transform(_matches(text, patterns[kind]), lambda x: x.withField("kind", number))


def _strict(text: Column, kind: str) -> Column:
    return F.filter(_spans(text, kind, STRICT), lambda x: _valid(kind, x["value"]))


def _proposed(text: Column, kind: str) -> Column:
    """Broad finds, without numbers that can be no card (by the checksum) or phone (by the length)."""
    def possible(x: Column) -> Column:
        digits = F.regexp_replace(x["value"], "[^0-9]", "")
        if kind == "card":
            return F.char_length(digits).between(12, 19) & _checksum_holds(digits)
        return F.char_length(digits) <= 15 if kind == "phone" else F.lit(True)

    return F.filter(_spans(text, kind, BROAD), possible)


def find(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_hash, base (strict finds), added (accepted proposals).

    Both are arrays of (kind, start, end), ordered by kind and start; kind is a position in KINDS.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        docs.select(F.col("doc_id"), text.alias("text"))
        .select("doc_id", F.xxhash64("text").alias("text_hash"),
                F.concat(*[_strict(F.col("text"), kind) for kind in KINDS]).alias("base"),
                F.concat(*[_proposed(F.col("text"), kind) for kind in KINDS]).alias("proposed"))
    )
    short = "transform(base, x -> struct(x.kind as kind, x.start as start, x.end as end))"
    base = rows.select("doc_id", "text_hash", F.expr(short).alias("base"))
    proposals = (
        rows.where("size(proposed) > 0").select("doc_id", "text_hash", "base", F.explode("proposed").alias("span"))
        .select("doc_id", "text_hash", "span.*", F.expr("exists(base, x -> x.start < span.end and span.start < x.end)").alias("known"))
        .distinct()
    )
    none = F.expr("cast(array() as array<struct<kind:int,start:int,end:int>>)")
    proposals = stored(_with_features(proposals))
    accepted = _accepted(proposals)
    if accepted is None:
        return base.withColumn("added", none)
    added = accepted.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("added"))
    same = base["doc_id"].eqNullSafe(added["doc_id"]) & (base["text_hash"] == added["text_hash"])
    return base.join(added, same, "left").select(base["*"], F.coalesce("added", none).alias("added"))


def _with_features(proposals: DataFrame) -> DataFrame:
    def count(characters: str) -> Column:
        return F.char_length(F.regexp_replace("value", f"[^{characters}]", ""))

    before = F.lower("before")
    return proposals.withColumns({
        "length": F.char_length("value"),
        "digits": count("0-9"),
        "letters": count("A-Za-z"),
        "separators": count(r"\x20()./-"),
        "dots": count("."),
        "groups": F.size(F.split("value", "[^0-9]+")),
        "plus": F.col("value").startswith("+") | F.col("before").endswith("+"),
        "brackets": F.col("value").contains("("),
        "joined_before": F.col("before").rlike(r"[\p{L}0-9]$"),
        "joined_after": F.col("after").rlike(r"[\p{L}0-9]"),
        "quoted": F.col("before").rlike("[\"']$"),
        "assigned": F.col("before").rlike("[=:]\\s*[\"']?$"),
        "named_contact": before.rlike("tel|phone|fon|call|fax|mobil|mail|contact"),
        "named_payment": before.rlike("card|visa|pay|konto|account|iban"),
        "named_machine": before.rlike(r"\bip\b|host|server|address|login"),
    }).select("doc_id", "text_hash", "start", "end", "known", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def _examples(spark: SparkSession) -> DataFrame:
    """The proposals in the example texts with their features; `known` are those that a mark of the same kind confirms."""
    texts = spark.createDataFrame(example_rows(), "doc_id long, text string, marked string, first int, last int")
    spans = F.explode(F.concat(*[_proposed(F.col("text"), kind) for kind in KINDS])).alias("span")
    names = F.array(*map(F.lit, KINDS))
    known = F.coalesce(F.get(names, F.col("span.kind")) == F.col("marked"), F.lit(False)) & F.expr("span.start < last and first < span.end")
    rows = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "marked", "first", "last", spans)
    return _with_features(rows.select("doc_id", "text_hash", "span.*", known.alias("known")))


def _accepted(proposals: DataFrame) -> DataFrame | None:
    """Unknown proposals with a score from the threshold up; None if no score is sure enough."""
    sample = stored(_examples(proposals.sparkSession).select(*FEATURES, F.col("known").cast("double").alias("label"), F.xxhash64("doc_id").alias("order")).coalesce(1))
    learning = sample.where("pmod(order, 3) > 0")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(vectors.transform(learning))
    threshold = _threshold(_scored(model, vectors.transform(sample.where("pmod(order, 3) = 0"))))
    if threshold is None:
        return None
    chosen = _scored(model, vectors.transform(proposals.where("not known"))).where(F.col("score") >= threshold)
    return chosen.select("doc_id", "text_hash", F.col("kind").cast("int"), "start", "end")


def _scored(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def _threshold(checked: DataFrame) -> float | None:
    """The lowest hundredth from which up at least PRECISION of the proposals are true."""
    bins = checked.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(F.sum("label").alias("true"), F.count("*").alias("all"))
    true = total = 0
    best = None
    for row in sorted(bins.collect(), key=lambda row: -row.bin):
        true, total = true + row.true, total + row["all"]
        if true >= PRECISION * total:
            best = row.bin / 100
    return best


def _text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: strict finds per kind and their digest, and all spans."""
    counts = [F.expr(f"size(filter(base, x -> x.kind = {i}))").cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return find(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_text(F.col("base")), 256).alias("base_sha256"),
        _text(F.sort_array(F.concat("base", "added"))).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with each span of personal data replaced by its kind in angle brackets.

    All other columns stay.  Of spans that overlap, the first names the kind and the whole
    stretch goes.  A column n_chars, if there is one, follows the new text.
    """
    spans = (
        find(docs).withColumn("spans", F.concat("base", "added")).where("size(spans) > 0")
        .selectExpr("doc_id", "text_hash", "array_sort(transform(spans, x -> struct(x.start as start, x.end as end, x.kind as kind))) as spans")
        .distinct()
    )
    text = F.col("row.text").cast("string")
    may_hold = F.coalesce(F.col("text").cast("string").rlike("[0-9@]"), F.lit(False))
    rows = docs.where(may_hold).select(F.struct("*").alias("row"))
    joined = rows.join(spans, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("text_hash")), "left")
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])

    def step(done: Column, x: Column) -> Column:
        between = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        out = F.when(x["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], between, F.get(names, x["kind"])))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate(
        "spans", start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))
    )
    row = F.col("row").withField("text", F.coalesce(cleaned, text))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length(F.coalesce(cleaned, text)).cast(docs.schema["n_chars"].dataType))
    return joined.select(row.alias("row")).select("row.*").unionByName(docs.where(~may_hold))

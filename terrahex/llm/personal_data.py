"""Finds personal data with fixed patterns, and more of it by the words that stand before it.

1. Addresses, cards and phone numbers have patterns of their own.  Keys of 32 or more hexadecimal digits are
   certain as well.
2. Such certain entities induce patterns: the two words before them, wherever they stand.  In the graph of patterns and values, a pattern is as good
   as its values, and a value as its best pattern; a few rounds of joins spread the scores.
3. What stands after a pattern with a high score is an identifier too, whatever it looks like.

Everything is done with DataFrame functions.  Places are code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrahex.session import materialize

#: Possessive repeats match the same as greedy ones here, as nothing follows them, but need no stack for long runs.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without a match of these can't have the entity; they are quick to test.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
LEARNED = "identifier"
KINDS = (*PATTERNS, LEARNED)

#: A value has 8 or more letters, digits and dashes, with a digit among them.
VALUE = r"(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
#: Two words and perhaps a quote, then what is looked for.  A match takes the first word only, so that matches can share words.
IN_CONTEXT = r"(?<!\S)(?=(\S++\s++\S++\s++[\"']?(?:%s)))\S++"
#: Stands for the missing words before a text's first and second word.
START = "^ ^ "
CERTAIN_KEY = r"^(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,}$"
#: A pattern needs so many different values, and such a score, to be believed.
SUPPORT, CONFIDENCE, ROUNDS = 5, 0.8, 3


def luhn(number: Column) -> Column:
    """Whether the digits of a text pass the checksum of card numbers."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d > "4", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    n_digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    if kind == "ip":
        # A part is at most 255, however many zeros it begins with.
        return F.forall(F.split(match, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.substring(p, -3, 3).cast("int") <= 255))
    if kind == "card":
        return F.when(n_digits.between(12, 19), luhn(match)).otherwise(False)
    if kind == "phone":
        return n_digits.between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, keep) -> Column:
    """``start``, ``stop`` and ``value`` of the leftmost non-overlapping matches that ``keep`` accepts."""
    parts = F.arrays_zip(F.split(text, pattern).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    kind = "array<struct<start: int, stop: int, value: string>>"

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        stop = start + F.coalesce(F.length(part["value"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), stop.alias("stop"), part["value"].alias("value"))).cast(kind)
        accepted = F.coalesce(part["value"].isNotNull() & keep(part["value"]), F.lit(False))
        return F.struct(stop.alias("at"), F.when(accepted, F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found")), step, lambda s: s["found"])


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Adds ``base_spans``: kind number, start, stop and value of every fixed pattern's valid matches."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast("array<struct<start: int, stop: int, value: string>>")
    found = {f"_{k}": F.when(text.rlike(HINTS[k]), matches(text, p, lambda m, k=k: valid(k, m))).otherwise(none) for k, p in PATTERNS.items()}
    span = lambda kind: lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["stop"].alias("stop"), m["value"].alias("value"))
    spans = [F.transform(f"_{k}", span(i)) for i, k in enumerate(PATTERNS)]
    return docs.withColumns(found).withColumn("base_spans", F.sort_array(F.concat(*spans))).drop(*found)


def in_context(text: Column, wanted: str) -> Column:
    """``start``, ``stop``, ``value`` and ``pattern``, the two words before it, of everything that ``wanted`` matches after white space."""
    text, pattern = F.concat(F.lit(START), text), IN_CONTEXT % wanted
    first = matches(text, pattern, lambda m: F.lit(True))
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))

    def place(m: Column) -> Column:
        before = F.regexp_extract(m["whole"], r"^\S++\s++\S++\s++[\"']?", 0)
        start = m["first"]["start"] + F.length(before) - len(START)
        value = F.substring(m["whole"], F.length(before) + 1, F.length(m["whole"]))
        return F.struct(start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("value"),
                        F.lower(F.trim(F.regexp_replace(before, r"[\s\"']+", " "))).alias("pattern"))

    return F.transform(F.arrays_zip(first.alias("first"), whole.alias("whole")), place)


def contexts(based: DataFrame, *keys: str) -> DataFrame:
    """Every value that may be an identifier and every base span, with the two words before it as ``pattern``.

    Base spans are ``sure``.  Values within them are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    within = lambda m: F.exists("base_spans", lambda b: (b["start"] <= m["start"]) & (b["stop"] >= m["stop"]))
    begins = lambda m: F.exists("base_spans", lambda b: b["start"] == m["start"])
    values = F.when(text.rlike("[0-9]"), F.filter(in_context(text, VALUE), lambda m: ~within(m)))
    seeds = F.when(F.size("base_spans") > 0, F.filter(in_context(text, "|".join(PATTERNS.values())), begins))
    mark = lambda found, sure: F.coalesce(F.transform(found, lambda m: m.withField("sure", F.lit(sure))), F.array())
    return based.select(*keys, F.explode(F.concat(mark(values, 0.0), mark(seeds, 1.0))).alias("m")).select(*keys, "m.*")


def learn_patterns(found: DataFrame) -> DataFrame:
    """The patterns to believe, with their ``score``.

    ``found`` has ``pattern``, ``value`` and ``sure``, which is 1 for values known to be personal.  Patterns with fewer than ``SUPPORT``
    different values are left out at once: most contexts occur a single time.  A pattern's score is the share of its values that are personal: those
    known to be, and those that another believed pattern has too.  So no pattern can raise its own score.
    """
    sure = F.when(F.col("value").rlike(CERTAIN_KEY), 1.0).otherwise(F.col("sure"))
    edges = found.groupBy("pattern", "value").agg(F.max(sure).alias("sure"))
    common = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= SUPPORT)
    edges = materialize(edges.join(common, "pattern"))
    known = edges.groupBy("value").agg(F.max("sure").alias("known"))
    edges = materialize(edges.select("pattern", "value").join(known, "value"))
    belief = edges.select("pattern", F.col("known").alias("belief"))
    for _ in range(ROUNDS):
        patterns = materialize(belief.groupBy("pattern").agg(F.avg("belief").alias("score")).where(F.col("score") >= CONFIDENCE))
        believed = edges.join(patterns, "pattern", "left").withColumn("own", F.col("score").isNotNull().cast("int"))
        backing = believed.groupBy("value").agg(F.sum("own").alias("all"))
        belief = believed.join(backing, "value").select("pattern", F.when(F.col("all") > F.col("own"), 1.0).otherwise(F.col("known")).alias("belief"))
    return belief.groupBy("pattern").agg(F.avg("belief").alias("score")).where(F.col("score") >= CONFIDENCE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``base_spans`` and ``spans`` to every row of ``docs``, which needs ``text``.

    A span has ``start``, ``kind`` (its number in ``KINDS``), ``stop`` and ``value``, in order of start and kind.  ``spans`` has all of
    ``base_spans`` and the identifiers that patterns found, unless these lie within a base span.  NULL and empty texts have none.
    Other columns stay; repeated rows are searched like any others.
    """
    keys = ["_id", "_text"]  # equal texts have equal spans, so rows that repeat can share them
    id_ = F.col("doc_id") if "doc_id" in docs.columns else F.lit(0)
    rows = docs.withColumns({"_id": F.xxhash64(id_), "_text": F.xxhash64("text")})
    based = with_base_spans(rows)
    found = materialize(contexts(based, *keys))
    learned = found.where("sure = 0").join(learn_patterns(found), "pattern").groupBy(keys).agg(F.collect_set(F.struct(
        "start", F.lit(KINDS.index(LEARNED)).alias("kind"), "stop", "value")).alias("_learned"))
    new = F.coalesce("_learned", F.array().cast(dict(based.dtypes)["base_spans"]))
    return based.join(learned, keys, "left").withColumn("spans", F.sort_array(F.concat("base_spans", new))).drop(*keys, "_learned")


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["stop"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Replaces all personal data in ``text`` by its kind in brackets; other columns stay as they are.

    Spans that overlap become one, named after the first.  NULL texts stay NULL.
    """
    id_ = [c for c in ("doc_id", "text") if c in docs.columns]
    rows = find_personal_data(docs.select(F.struct("*").alias("_doc"), *id_))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        tag = F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit("]"))
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), F.when(fresh, F.concat(
            state["parts"], F.array(F.concat(between, tag)))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(F.col("text"))
    return rows.select(F.col("_doc").withField("text", clean).alias("_doc")).select("_doc.*")

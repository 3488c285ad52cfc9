r"""Personal data in texts: well-formed identifiers, and unseen ones found by their context.

Addresses and numbers of known form are found by pattern.  They also serve as seeds: the words
next to them are contexts, other digit-bearing strings stand in the same contexts, and the
confidence that seeds lend to contexts and contexts to strings is passed on for some rounds.
Strings that end up with a high confidence are reported as identifiers of kind ``id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from clickcredit.llm.scratch import stored

#: Patterns of the known kinds, in the order in which spans with one start are listed.  A look
#: behind keeps each run of characters from being tried again at every place in it.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Strings of at least 6 letters, digits and joining signs, two or more of them digits.
CANDIDATE = r"(?<![\p{L}0-9_/+@.-])(?=[\p{L}_/+-]*+[0-9][\p{L}_/+-]*+[0-9])[\p{L}0-9_/+-]{6,}+(?![@.][\p{L}0-9])"

#: Characters on either side in which a string's neighbouring words are looked for.
CONTEXT = 40

#: Access keys of a well-known form, which are seeds too, and words that announce a secret.
ACCESS_KEY = "^(AKIA|ASIA)[A-Z0-9]{16}$"
ANNOUNCING = ("password", "passwd", "pwd", "secret", "token")

ROUNDS = 3

#: Numbers that are combined together.
BLOCK = 256

#: Confidence from which a string counts as an identifier, and rows that a context's confidence is diluted by.
CONFIDENT = 0.7
DILUTION = 2


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, it and all before it combined.

    Arrays can only be built by copying them, so totals run within blocks and then over the
    blocks, or the time would grow with the square of the length.
    """
    joined = lambda before, n: F.coalesce(combine(before, n), n)

    def along(values: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(values, none, lambda done, n: F.concat(done, F.array(joined(F.try_element_at(done, F.lit(-1)), n))))

    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK)), lambda at: at <= F.size(numbers))
    inside = F.transform(starts, lambda at: along(F.slice(numbers, at, BLOCK)))
    return bound(inside, lambda blocks: bound(
        along(F.transform(blocks, lambda block: F.element_at(block, -1))),
        lambda ends: F.flatten(F.transform(blocks, lambda block, i: F.transform(block, lambda n: joined(F.get(ends, i - 1), n))))))


def apart(others: Column, known: Column) -> Column:
    """Those of ``others``, which don't overlap each other, that overlap none of ``known`` either."""
    flat = lambda spans, other: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(other).alias("other"), s["end"].alias("end")))

    def free(spans: Column) -> Column:
        # A known span that starts before another's end follows it directly; earlier ones may reach into it from further away.
        reach = running(F.transform(spans, lambda s: F.when(s["other"], 0).otherwise(s["end"])), F.greatest)
        return bound(reach, lambda ends: F.transform(spans, lambda s, i: F.when(
            s["other"], (F.get(ends, i) <= s["start"]) & F.coalesce(F.get(spans, i + 1)["start"] >= s["end"], F.lit(True)))))

    both = F.array_sort(F.concat(flat(known, False), flat(others, True)))
    marks = F.array_compact(bound(both, free))
    chosen = bound(marks, lambda good: F.filter(others, lambda o, i: F.get(good, i)))
    return F.when(F.size(known) > 0, chosen).otherwise(others)


def matches(text: str, pattern: str) -> Column:
    """All matches of a pattern as structs of start, end, value, word before and word after.

    Starts and ends count characters.  They are running sums over the lengths of the matches
    and of the pieces between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def placed(zipped: Column) -> Column:
        ends = running(F.transform(zipped, lambda m: F.char_length(m["left"]) + F.char_length(m["value"])), lambda a, b: a + b)
        return F.zip_with(zipped, ends, lambda m, end: F.struct(
            (end - F.char_length(m["value"])).alias("start"), end.alias("end"), m["value"].alias("value"),
            F.regexp_extract(F.lower(F.right(m["left"], F.lit(CONTEXT))), r"(\p{L}+)[^\p{L}]*$", 1).alias("before"),
            F.regexp_extract(F.lower(F.left(m["right"], F.lit(CONTEXT))), r"^[^\p{L}]*(\p{L}+)", 1).alias("after")))

    def between(values: Column) -> Column:
        return bound(F.split(text, pattern, -1), lambda pieces: F.filter(
            F.arrays_zip(values.alias("value"), pieces.alias("left"), F.slice(pieces, F.lit(2), F.size(pieces)).alias("right")),
            lambda m: m["value"].isNotNull()))

    return bound(found, lambda values: F.when(F.size(values) > 0, bound(between(values), placed)).otherwise(empty))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    backwards = F.reverse(digits(value))
    places = F.sequence(F.lit(1), F.char_length(backwards))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def well_formed(kind: str, value: Column) -> Column:
    count = F.char_length(digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"))
    if kind == "card":
        return count.between(14, 19) & passes_luhn(value)
    if kind == "phone":
        return count.between(10, 15)
    return F.lit(True)


def known_identifiers(text: str) -> Column:
    """Well-formed identifiers of all known kinds, by start and kind."""
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string,before:string,after:string>>")

    def of_kind(rank: int, kind: str) -> Column:
        sign = {"email": "@", "phone": "+"}.get(kind)
        possible = F.col(text).contains(sign) if sign else F.col(text).rlike("[0-9]")
        good = F.filter(matches(text, PATTERNS[kind]), lambda m: well_formed(kind, m["value"]))
        named = F.transform(good, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"),
            m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after")))
        return F.when(possible, named).otherwise(empty)

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(PATTERNS)]))


def listed(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def discovered(rows: DataFrame) -> DataFrame:
    """Strings that their contexts mark as identifiers: ``(row, start, end)``.

    ``rows(row, known, others)`` holds each text's well-formed identifiers and its other
    candidates.  A context is the word before or the word after a string.  Its confidence is the
    mean confidence of the strings in it, diluted by ``DILUTION``; a string's is the chance that
    at least one of its contexts is right.  Well-formed identifiers and access keys keep
    confidence 1, and so do contexts that announce a secret.
    """
    def occurrences(column: str, seed: bool) -> DataFrame:
        return (rows.select("row", F.explode(column).alias("m"))
                .select("row", "m.start", "m.end", F.xxhash64("m.value").alias("string"), F.lit(seed).alias("known"),
                        (F.lit(seed) | F.col("m.value").rlike(ACCESS_KEY)).alias("seed"),
                        F.array(F.concat(F.lit("before "), "m.before"), F.concat(F.lit("after "), "m.after")).alias("contexts")))

    found = stored(occurrences("known", True).union(occurrences("others", False)), "identifier-contexts")
    graph = stored(found.select("string", "seed", F.explode("contexts").alias("context")).where("context not in ('before ', 'after ')")
                   .groupBy("string", "context").agg(F.max("seed").alias("seed"), F.count("*").alias("n")), "identifier-graph")
    trust = graph.select("string", F.col("seed").cast("double").alias("trust")).groupBy("string").agg(F.max("trust").alias("trust"))
    for _ in range(ROUNDS):
        contexts = (graph.join(trust, "string").groupBy("context")
                    .agg((F.sum(F.col("trust") * F.col("n")) / (F.sum("n") + DILUTION)).alias("weight"))
                    .withColumn("weight", F.when(F.col("context").isin([f"before {word}" for word in ANNOUNCING]), 1.0).otherwise(F.col("weight"))))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("weight"), F.lit(1e-9)))))
        trust = (graph.join(contexts, "context").groupBy("string")
                 .agg(F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("trust"))).checkpoint()
    return found.where("not known").join(trust.where(F.col("trust") >= CONFIDENT), "string").select("row", "start", "end")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``(doc_id, known, spans)`` for every row of ``docs(doc_id, text)``.

    ``known`` holds the well-formed identifiers, ``spans`` these and the discovered ones, both
    by start, then kind.  Discovered strings never overlap well-formed identifiers.  Null
    texts count as empty; repeated rows are treated alike.  Extra columns are ignored.
    """
    text = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(text.select(F.monotonically_increasing_id().alias("row"), "doc_id", known_identifiers("text").alias("known"),
                              F.when(F.col("text").rlike("[0-9]"), matches("text", CANDIDATE)).alias("others"))
                  .withColumn("others", apart(F.col("others"), F.col("known"))), "identifiers")
    more = (discovered(rows).groupBy("row")
            .agg(F.collect_list(F.struct("start", F.lit(len(PATTERNS)).alias("rank"), F.lit("id").alias("kind"), "end")).alias("more")))
    known = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return (rows.select("row", "doc_id", known.alias("known")).join(more, "row", "left")
            .select("doc_id", "known", F.array_sort(F.concat("known", F.coalesce("more", none))).alias("spans")))

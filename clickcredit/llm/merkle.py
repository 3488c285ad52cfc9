"""Document fingerprints: Merkle trees over the lines and passages of a text.

A passage is part of a sentence, at most ``PASSAGE`` characters long; a line's hash comes from
its passages' hashes, and the root from its lines' hashes.  Equal roots mean equal texts, and
where roots differ, the differing lines and passages show what was edited.  A text's first
``HEAD`` characters are cut finer, so that short texts have several passages too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

PASSAGE = 48

#: Characters at the start of a text whose passages are at most ``HEAD_PASSAGE`` long.
HEAD = 72
HEAD_PASSAGE = 8

#: Rows that a stretch of neighbouring ids should hold, and the most stretches there may be.
STRETCH_ROWS = 1024
STRETCHES = 200_000


def passages(line: Column, size: int) -> Column:
    return F.regexp_extract_all(line, F.lit(rf"[^.!?]{{1,{size}}}[.!?]*|[.!?]+"), F.lit(0))


def tree(text: str | Column) -> Column:
    """Hashes of a text's passages, in an array for each line."""
    def branch(line: Column, number: Column) -> Column:
        rest = F.right(line, F.greatest(F.char_length(line) - HEAD, F.lit(0)))
        first = F.concat(passages(F.left(line, F.lit(HEAD)), HEAD_PASSAGE), passages(rest, PASSAGE))
        return F.transform(F.when(number == 0, first).otherwise(passages(line, PASSAGE)), lambda p: F.xxhash64(p))

    return F.transform(F.split(text, "\n"), branch)


def fingerprint(branches: str | Column) -> Column:
    """A tree as text: the root, then each line's passages after a slash.

    The root is 32 digits long; a passage is given by the last 8 digits of its hash.
    """
    branches = F.col(branches) if isinstance(branches, str) else branches
    lines = F.transform(branches, lambda line: F.xxhash64(line))
    root = F.concat(_digits(F.xxhash64(lines), 16), _digits(F.xxhash64(F.lit("root"), lines), 16))
    passages = F.transform(branches, lambda line: F.array_join(F.transform(line, lambda h: _digits(h, 8)), ""))
    return F.concat(root, F.lit("/"), F.array_join(passages, "/"))


def _digits(value: Column, count: int) -> Column:
    return F.lower(F.right(F.lpad(F.hex(value), 16, "0"), F.lit(count)))


def likeness(one: str | Column, other: str | Column) -> Column:
    """Share of passages that two trees have in common, 0 to 1; 1 for two trees without any."""
    one, other = F.flatten(one), F.flatten(other)
    common, every = F.size(F.array_intersect(one, other)), F.size(F.array_union(one, other))
    return F.when(every == 0, 1.0).otherwise(2.0 * common / (every + common))


def edited_lines(one: str | Column, other: str | Column) -> Column:
    """Numbers (from 1) of the lines whose branches differ between two trees."""
    pairs = F.arrays_zip(F.col(one).alias("a"), F.col(other).alias("b"))
    marked = F.transform(pairs, lambda pair, i: F.when(~pair["a"].eqNullSafe(pair["b"]), i + 1))
    return F.array_compact(marked)


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with the tree of each text, and the next document's text and tree.

    The next document is the one with the next smaller doc_id, after the smallest the one
    with the largest.  Ids are cut into stretches of about ``STRETCH_ROWS`` rows, and each
    stretch also gets the first row of the one below it, so that no task orders more than a
    stretch.  Only the list of stretches, which is bounded, is ordered as a whole.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows, low, high = docs.agg(F.count("doc_id"), F.min("doc_id"), F.max("doc_id")).first()
    count = max(1, min(STRETCHES, rows // STRETCH_ROWS))
    width = min(2**63 - 1, ((high or 0) - (low or 0)) // count + 1)
    placed = docs.withColumn("stretch", F.coalesce(F.expr(f"doc_id div {width}L"), F.lit((low or 0) // width)))
    heads = placed.groupBy("stretch").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("stretch")
    above = F.coalesce(F.lead("stretch").over(order), F.first("stretch").over(order))
    guests = docs.join(F.broadcast(heads.select("doc_id", above.alias("stretch"))), "doc_id").select("doc_id", "text", "stretch")
    hashed = (placed.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
              .repartition("stretch").withColumn("tree", tree("text")))
    following = Window.partitionBy("stretch").orderBy("guest", F.desc("doc_id"))
    return (hashed.withColumn("next_text", F.lead("text").over(following))
            .withColumn("next_tree", F.lead("tree").over(following)).where("not guest")
            .select("doc_id", "text", "tree", F.coalesce("next_text", F.lit("")).alias("next_text"),
                    F.coalesce("next_tree", tree(F.lit(""))).alias("next_tree")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all rows of ``docs(doc_id, text)`` and of edited versions of their texts.

    The edit replaces the last third of a text's characters with as many from the start of the
    next document.  Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, edited_lines)``: the likeness of the text's tree to the edited
    text's and to the next document's, and the lines that the edit changed.  Null texts count as
    empty; repeated rows are neighbours; rows without a doc_id come last.  Extra columns are
    ignored.
    """
    third = F.expr("char_length(text) div 3")
    edited = F.concat(F.expr("left(text, int(char_length(text) - char_length(text) div 3))"), F.left("next_text", third.cast("int")))
    both = (with_next(docs).withColumn("edited", edited).withColumn("edited_tree", tree("edited")))
    return both.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint("tree").alias("fingerprint"), fingerprint("edited_tree").alias("edited_fingerprint"),
                       likeness("tree", "edited_tree").alias("near_edited"), likeness("tree", "next_tree").alias("near_next"),
                       edited_lines("tree", "edited_tree").alias("edited_lines"))
